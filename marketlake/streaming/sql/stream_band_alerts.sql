SELECT q.symbol, q.date,
       CASE WHEN q.close > bollinger_upper + 1e-6 THEN 'above'
            WHEN q.close < bollinger_lower - 1e-6 THEN 'below' END AS side,
       quote_id, q.close, if(side = 'above', bollinger_upper, bollinger_lower) AS band,
       s.date AS band_date
FROM ($usable_quotes) AS q
ASOF JOIN ($silver_backfill) AS s ON q.symbol = s.symbol AND q.date > s.date
QUALIFY row_number() OVER (PARTITION BY q.symbol, q.date, side ORDER BY fetched_at, quote_id) = 1
  AND side IS NOT NULL AND isfinite(bollinger_upper) AND isfinite(bollinger_lower)
