SELECT symbol, date, sqrt(avg(r * r) OVER (w ROWS 19 PRECEDING)) AS baseline,
       sqrt(avg(r * r) OVER (w ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING)) AS actual
FROM ($log_returns)
WINDOW w AS (PARTITION BY symbol ORDER BY date)
QUALIFY row_number() OVER w >= 20 AND lead(date, 5) OVER w IS NOT NULL AND date >= '2024-01-01'
