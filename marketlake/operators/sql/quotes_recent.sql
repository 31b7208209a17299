SELECT *
FROM ($listed_history)
WHERE bar_time::DATE IN (
  SELECT DISTINCT (bar_ts AT TIME ZONE 'Asia/Kolkata')::DATE AS date
  FROM quote_feed
  WHERE date <= '2024-04-05'
  ORDER BY date DESC
  LIMIT 5
)
