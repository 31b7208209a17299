SELECT object_key, size_bytes, date,
       object_key IS NOT DISTINCT FROM
         strftime(date, 'bronze/stocks/year=%Y/month=%m/day=%d/data.parquet') AS canonical
FROM ($dated_objects)
WHERE starts_with(object_key, 'bronze/stocks/')
