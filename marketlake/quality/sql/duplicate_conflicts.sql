SELECT symbol, bar_time::DATE AS date, count(*) AS copies,
       count(DISTINCT (open, high, low, close, adj_close, volume)) AS versions,
       min(close) AS min_close, max(close) AS max_close,
       first(close ORDER BY volume DESC NULLS LAST, close DESC) AS kept_close
FROM ($raw_bars)
WHERE bar_time IS NOT NULL AND symbol IS NOT NULL AND NOT isnan(close)
GROUP BY ALL
HAVING versions >= 2
