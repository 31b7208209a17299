-- Silver's columns for any relation of bars named history.
WITH framed AS (
  SELECT date, symbol, open, high, low, close, adj_close, volume,
         avg(close) OVER (w ROWS 19 PRECEDING) AS sma_20,
         avg(close) OVER (w ROWS 49 PRECEDING) AS sma_50,
         avg(close) OVER (w ROWS 199 PRECEDING) AS sma_200,
         avg(close) OVER (w ROWS 11 PRECEDING) AS ema_12,
         avg(close) OVER (w ROWS 25 PRECEDING) AS ema_26,
         stddev_samp(close) OVER (w ROWS 19 PRECEDING) AS deviation,
         avg(volume) OVER (w ROWS 19 PRECEDING) AS mean_volume,
         lag(close) OVER w AS previous
  FROM history
  WINDOW w AS (PARTITION BY symbol ORDER BY date)
), averaged AS (
  SELECT *,
         avg(ema_12 - ema_26) OVER (w ROWS 8 PRECEDING) AS signal,
         avg(greatest(close - previous, 0)) OVER (w ROWS 13 PRECEDING) AS rise,
         avg(greatest(previous - close, 0)) OVER (w ROWS 13 PRECEDING) AS fall
  FROM framed
  WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
SELECT date, symbol, open, high, low, close, adj_close, volume,
       sma_20, sma_50, sma_200, ema_12, ema_26,
       ema_12 - ema_26 AS macd,
       signal AS macd_signal,
       ema_12 - ema_26 - signal AS macd_histogram,
       CASE WHEN fall = 0 THEN 100 ELSE 100 - 100 / (1 + rise / fall) END AS rsi_14,
       sma_20 + 2 * deviation AS bollinger_upper,
       sma_20 - 2 * deviation AS bollinger_lower,
       (close - previous) / nullif(previous, 0) AS daily_return,
       mean_volume AS volume_sma_20,
       volume / nullif(mean_volume, 0) AS volume_ratio,
       year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day
FROM averaged
