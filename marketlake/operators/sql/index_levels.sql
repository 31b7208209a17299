SELECT (bar_ts AT TIME ZONE 'Asia/Kolkata')::DATE AS date,
       first(close_price ORDER BY volume DESC NULLS LAST, close_price DESC) AS level
FROM index_bars
WHERE isfinite(close_price) AND close_price > 0
GROUP BY ALL
