-- The cleaning rule for any relation named to_clean.
SELECT bar_time::DATE AS date, symbol, open, high, low, close, adj_close, volume
FROM to_clean
WHERE bar_time IS NOT NULL AND symbol IS NOT NULL AND NOT isnan(close)
QUALIFY row_number() OVER (
  PARTITION BY symbol, bar_time::DATE
  ORDER BY volume DESC NULLS LAST, close DESC, adj_close DESC NULLS LAST,
           open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST
) = 1
