WITH dated AS (
  SELECT ticker, (bar_ts AT TIME ZONE 'Asia/Kolkata')::DATE AS date
  FROM quote_feed
  WHERE date <= '2024-04-05'
), starts(period, start) AS (
  SELECT '1d', max(date) FROM dated
  UNION ALL
  SELECT '5d', min(date) FROM (SELECT DISTINCT date FROM dated ORDER BY date DESC LIMIT 5)
  UNION ALL
  VALUES ('1mo', DATE '2024-03-05'), ('3mo', DATE '2024-01-05'), ('6mo', DATE '2023-10-05'),
         ('1y', DATE '2023-04-05'), ('2y', DATE '2022-04-05'), ('5y', DATE '2019-04-05'),
         ('10y', DATE '2014-04-05'), ('ytd', DATE '2024-01-01'), ('max', DATE '-infinity')
)
SELECT period, ticker[:-4] AS symbol, count(*) AS feed_rows, count(DISTINCT date) AS dates,
       min(date) AS first_date, max(date) AS last_date
FROM dated
JOIN starts ON date >= start
WHERE ticker IN (SELECT symbol || '.NS' FROM listings)
GROUP BY period, ticker
