WITH latest AS (
  SELECT *
  FROM ($silver_backfill)
  WHERE date <= '2024-04-05'
  QUALIFY date = max(date) OVER (PARTITION BY symbol)
)
SELECT symbol, date, (DATE '2024-04-05' - date)::INT AS age_days, close, sma_50, sma_200, rsi_14,
       volume_ratio,
       (rank() OVER (ORDER BY round(rsi_14, 6)) - 1) / count(*) OVER () AS rsi_percentile
FROM latest
