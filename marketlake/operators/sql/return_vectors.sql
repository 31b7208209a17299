WITH in_year AS (
  SELECT * FROM ($log_returns) WHERE date BETWEEN '2024-01-01' AND '2024-04-05'
)
SELECT symbol, date, coalesce(r, 0) AS x
FROM (SELECT symbol FROM in_year GROUP BY symbol HAVING count(*) >= 30)
CROSS JOIN (SELECT DISTINCT date FROM in_year)
LEFT JOIN in_year USING (symbol, date)
QUALIFY min(x) OVER (PARTITION BY symbol) < max(x) OVER (PARTITION BY symbol)
