WITH changes AS (
  SELECT symbol, date, close - lag(close) OVER (PARTITION BY symbol ORDER BY date) AS price_change
  FROM ($clean_bars)
)
SELECT *, greatest(price_change, 0) AS gain, greatest(-price_change, 0) AS loss,
       avg(gain) OVER w AS avg_gain, avg(loss) OVER w AS avg_loss,
       CASE WHEN avg_loss = 0 THEN 100 ELSE 100 - 100 / (1 + avg_gain / avg_loss) END AS rsi_14
FROM changes
WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS 13 PRECEDING)
