WITH path AS (
  SELECT symbol, date, price, max(price) OVER (PARTITION BY symbol ORDER BY date) AS peak,
         1 - price / peak AS drawdown
  FROM ($priced_bars)
), trough AS (
  SELECT *
  FROM path
  WHERE drawdown > 0
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown DESC, date) = 1
)
SELECT symbol, max(p.drawdown) AS max_drawdown,
       max(p.date) FILTER (p.date < t.date AND p.price = t.peak) AS peak_date,
       max(t.date) AS trough_date,
       min(p.date) FILTER (p.date > t.date AND p.price >= t.peak) AS recovery_date,
       arg_max(p.drawdown, p.date) AS current_drawdown
FROM path AS p
LEFT JOIN trough AS t USING (symbol)
GROUP BY symbol
