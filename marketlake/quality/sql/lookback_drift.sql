WITH aged AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS age,
         date >= '2023-09-18' AS in_lookback
  FROM ($clean_bars)
  WHERE date <= '2024-04-05'
  QUALIFY age <= 200
)
SELECT symbol, count(*)::INT AS bars_full, count(*) FILTER (in_lookback)::INT AS bars_daily,
       avg(close) AS sma_200_full, avg(close) FILTER (in_lookback) AS sma_200_daily,
       avg(close) FILTER (age <= 50) AS sma_50_full,
       avg(close) FILTER (age <= 50 AND in_lookback) AS sma_50_daily,
       bars_daily < bars_full AS truncated
FROM aged
GROUP BY symbol
HAVING max(date) = '2024-04-05'
