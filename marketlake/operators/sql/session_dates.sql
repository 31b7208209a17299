SELECT DISTINCT (bar_ts AT TIME ZONE 'Asia/Kolkata')::DATE AS date FROM index_bars
