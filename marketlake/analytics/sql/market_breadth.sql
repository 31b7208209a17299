WITH silver AS (
  SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS previous FROM ($silver_backfill)
), days AS (
  SELECT date, count(*) AS symbols, count(*) FILTER (close > previous) AS advances,
         count(*) FILTER (close < previous) AS declines,
         count(*) FILTER (close = previous) AS unchanged,
         count(*) FILTER (isfinite(sma_50) AND close > sma_50 + 1e-6) AS above_sma_50,
         count(*) FILTER (isfinite(sma_200) AND close > sma_200 + 1e-6) AS above_sma_200
  FROM silver
  GROUP BY date
)
SELECT *, sum(advances - declines) OVER (ORDER BY date)::BIGINT AS advance_decline_line FROM days
