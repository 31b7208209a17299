WITH days AS (
  SELECT date, bool_or(layer = 'session') AS is_session,
         count(*) FILTER (layer = 'bronze') AS bronze_files,
         count(*) FILTER (layer = 'silver') AS silver_files,
         max(modified_at) FILTER (layer = 'bronze')
           > max(modified_at) FILTER (layer = 'silver') AS is_stale
  FROM (
    SELECT date, layer, modified_at FROM ($dated_objects) WHERE layer IN ('bronze', 'silver')
    UNION ALL
    SELECT date, 'session', NULL FROM ($session_dates)
  )
  WHERE date IS NOT NULL
  GROUP BY date
)
SELECT date, is_session, bronze_files, silver_files,
       CASE WHEN bronze_files = 0 AND silver_files = 0 THEN 'missing'
            WHEN bronze_files = 0 THEN 'orphan_silver'
            WHEN silver_files = 0 THEN 'no_silver'
            WHEN is_stale THEN 'stale_silver'
            WHEN bronze_files > 1 OR silver_files > 1 THEN 'fragmented'
            ELSE 'ok' END AS status
FROM days
