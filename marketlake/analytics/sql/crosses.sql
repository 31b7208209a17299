-- The crosses in any relation named silver.
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS n FROM silver
), gaps AS (
  SELECT symbol, 'sma' AS kind, date, close, sma_50 - sma_200 AS gap FROM numbered WHERE n >= 200
  UNION ALL
  SELECT symbol, 'macd', date, close, macd_histogram FROM numbered WHERE n >= 34
)
SELECT symbol, kind, date, if(gap > 0, 'up', 'down') AS direction, close
FROM gaps
WHERE isfinite(gap) AND abs(gap) > 1e-6
QUALIFY sign(gap) <> sign(lag(gap) OVER (PARTITION BY symbol, kind ORDER BY date))
