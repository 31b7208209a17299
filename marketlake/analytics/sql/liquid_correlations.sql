WITH liquid AS (
  SELECT symbol
  FROM ($priced_bars)
  GROUP BY symbol
  ORDER BY sum(if(isfinite(close) AND close > 0 AND volume > 0, close * volume, 0) ORDER BY date)
           DESC, symbol
  LIMIT 200
), moves AS (SELECT * FROM ($log_returns) SEMI JOIN liquid USING (symbol))
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*)::INT AS common_dates,
       CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
FROM moves AS a
JOIN moves AS b ON a.date = b.date AND a.symbol < b.symbol
GROUP BY ALL
HAVING count(*) >= 30
