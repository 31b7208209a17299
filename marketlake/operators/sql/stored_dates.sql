SELECT date, count(*) AS files, sum(size_bytes)::BIGINT AS size_bytes
FROM ($lake_files)
WHERE date IS NOT NULL
GROUP BY date
