WITH settings AS (
  SELECT run_id, job_name, (fired_at AT TIME ZONE 'Asia/Kolkata')::DATE AS as_of,
         CASE WHEN job_name IN ('ingest', 'refresh') THEN 'daily'
              WHEN job_name = 'silver' AND job_arg IS NULL THEN 'daily'
              WHEN job_name = 'silver' AND job_arg IN ('daily', 'backfill') THEN job_arg
              WHEN job_name = 'backfill' AND job_arg IS NULL THEN '5y'
              WHEN job_name = 'backfill' AND job_arg IN
                ('1d', '5d', '1mo', '3mo', '6mo', '1y', '2y', '5y', '10y', 'ytd', 'max') THEN job_arg
         END AS setting
  FROM run_requests
)
SELECT run_id, as_of, setting IS NOT NULL AS accepted, setting,
       CASE WHEN job_name = 'ingest' THEN as_of
            WHEN setting = 'daily' THEN as_of - 200
            WHEN setting = 'ytd' THEN make_date(year(as_of), 1, 1)
            WHEN setting LIKE '%mo' THEN as_of - to_months(try_cast(setting[:-3] AS INT))
            WHEN setting LIKE '%y' THEN as_of - to_years(try_cast(setting[:-2] AS INT))
       END::DATE AS read_from
FROM settings
