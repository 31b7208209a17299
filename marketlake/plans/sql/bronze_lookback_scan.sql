SELECT mode, year(bar_time)::INT AS year, month(bar_time)::INT AS month, day(bar_time)::INT AS day,
       count(*) AS rows_loaded
FROM bronze_bars, (VALUES ('backfill'), ('daily')) AS modes(mode)
WHERE bar_time IS NOT NULL AND (mode = 'backfill' OR bar_time >= '2023-09-18')
GROUP BY ALL
