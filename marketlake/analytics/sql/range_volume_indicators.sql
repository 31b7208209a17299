WITH bars AS (
  SELECT symbol, date, close, coalesce(volume, 0) AS shares,
         if(isfinite(high), high, close) AS h, if(isfinite(low), low, close) AS l,
         lag(close) OVER (PARTITION BY symbol ORDER BY date) AS previous
  FROM ($clean_bars)
  WHERE isfinite(close)
)
SELECT symbol, date, greatest(h - l, abs(h - previous), abs(l - previous)) AS true_range,
       avg(true_range) OVER frame AS atr_14,
       CASE WHEN max(h) OVER frame > min(l) OVER frame
            THEN 100 * (close - min(l) OVER frame) / (max(h) OVER frame - min(l) OVER frame)
       END AS stochastic_14,
       sum(CASE WHEN close > previous THEN shares WHEN close < previous THEN -shares ELSE 0 END)
         OVER (PARTITION BY symbol ORDER BY date)::BIGINT AS on_balance_volume
FROM bars
WINDOW frame AS (PARTITION BY symbol ORDER BY date ROWS 13 PRECEDING)
