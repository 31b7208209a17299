WITH known AS (
  SELECT *
  FROM ($usable_quotes)
  WHERE fetched_at <= TIMESTAMPTZ '2024-04-05 12:00:00+05:30'
  QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, quote_id DESC) = 1
)
SELECT symbol, date, quote_id, close, row_number() OVER w AS bars,
       avg(close) OVER (w ROWS 19 PRECEDING) AS sma_20,
       avg(close) OVER (w ROWS 199 PRECEDING) AS sma_200,
       (close - lag(close) OVER w) / nullif(lag(close) OVER w, 0) AS daily_return
FROM known
WINDOW w AS (PARTITION BY symbol ORDER BY date)
QUALIFY lead(date) OVER w IS NULL
