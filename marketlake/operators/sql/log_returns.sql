SELECT symbol, date, lag(date) OVER w AS previous_date, ln(price / lag(price) OVER w) AS r
FROM ($priced_bars)
WINDOW w AS (PARTITION BY symbol ORDER BY date)
QUALIFY r IS NOT NULL
