WITH prices AS (
  SELECT symbol, date_trunc('month', date)::DATE AS month, arg_max(price, date) AS price
  FROM ($priced_bars)
  GROUP BY ALL
), members AS (
  SELECT m.month, ln(m.price / earlier.price) AS momentum, ln(later.price / m.price) AS next_return,
         row_number() OVER (PARTITION BY m.month ORDER BY round(momentum, 9), m.symbol) AS place,
         count(*) OVER (PARTITION BY m.month) AS n
  FROM prices AS m
  JOIN prices AS earlier
    ON earlier.symbol = m.symbol AND earlier.month = m.month - INTERVAL 3 MONTHS
  LEFT JOIN prices AS later ON later.symbol = m.symbol AND later.month = m.month + INTERVAL 1 MONTH
)
SELECT month, (10 * (place - 1) // n + 1)::INT AS decile, count(*) AS symbols,
       avg(momentum) AS mean_momentum, count(next_return) AS followed,
       avg(next_return) AS mean_next_return
FROM members
GROUP BY ALL
