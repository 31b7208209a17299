SELECT date, symbol, open, high, low, close, adj_close, volume, quote_id
FROM ($usable_quotes)
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, quote_id DESC) = 1
