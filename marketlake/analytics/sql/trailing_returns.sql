WITH starts(period, start) AS (
  VALUES ('1mo', DATE '2024-03-05'), ('3mo', DATE '2024-01-05'), ('6mo', DATE '2023-10-05'),
         ('1y', DATE '2023-04-05'), ('2y', DATE '2022-04-05'), ('5y', DATE '2019-04-05'),
         ('10y', DATE '2014-04-05'), ('ytd', DATE '2023-12-31')
)
SELECT symbol, period, max(date) FILTER (date <= start) AS base_date, max(date) AS end_date,
       arg_max(price, date) / arg_max(price, date) FILTER (date <= start) - 1 AS total_return
FROM ($priced_bars), starts
WHERE date <= '2024-04-05'
GROUP BY symbol, period
HAVING base_date < end_date
