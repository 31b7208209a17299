WITH means AS (
  SELECT symbol, price, length, row_number() OVER w AS n,
         avg(price) OVER (w ROWS length - 1 PRECEDING) AS mean
  FROM ($priced_bars), (VALUES (12), (20), (26), (50), (200)) AS lengths(length)
  WINDOW w AS (PARTITION BY symbol, length ORDER BY date)
), signals AS (
  SELECT symbol, n, f.price, f.length AS fast, s.length AS slow,
         n >= s.length AND f.mean > s.mean + 1e-6 AS is_on
  FROM means AS f
  JOIN means AS s USING (symbol, n)
  WHERE f.length < s.length
), positions AS (
  SELECT *, lag(is_on, 1, false) OVER w AS held, lag(is_on, 2, false) OVER w AS was_held,
         price / lag(price) OVER w AS step
  FROM signals
  WINDOW w AS (PARTITION BY symbol, fast, slow ORDER BY n)
)
SELECT symbol, fast, slow, count(*) FILTER (held)::INT AS held_bars,
       count(*) FILTER (held AND NOT was_held)::INT AS entries,
       coalesce(product(step) FILTER (held), 1) AS growth,
       arg_max(price, n) / max(price) FILTER (n = slow) AS hold_growth
FROM positions
GROUP BY ALL
HAVING count(*) > slow
