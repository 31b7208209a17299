WITH adjusted AS (
  SELECT symbol, date, close / adj_close AS adjustment, split_factor
  FROM ($priced_bars)
  JOIN ($split_adjusted_bars) USING (symbol, date)
  WHERE isfinite(close) AND close > 0
)
SELECT symbol, date, lag(date) OVER w AS previous_date,
       lag(adjustment) OVER w / adjustment AS implied_ratio,
       lag(split_factor) OVER w / split_factor AS announced_ratio,
       CASE WHEN abs(ln(implied_ratio / announced_ratio)) <= ln(1.05) THEN 'confirmed'
            WHEN announced_ratio = 1 THEN 'unannounced'
            ELSE 'mismatch' END AS status
FROM adjusted
WINDOW w AS (PARTITION BY symbol ORDER BY date)
QUALIFY abs(ln(implied_ratio)) >= ln(1.2)
    AND abs(ln(lag(adjustment, 2) OVER w / lag(adjustment) OVER w)) <= ln(1.05)
    AND abs(ln(lead(adjustment) OVER w / adjustment)) <= ln(1.05)
