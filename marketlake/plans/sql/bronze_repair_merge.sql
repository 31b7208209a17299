WITH stored AS ($clean_bars), incoming AS (
  SELECT * EXCLUDE (quote_id) FROM ($latest_versions) WHERE symbol IN (SELECT symbol FROM listings)
)
SELECT i.*,
       CASE WHEN s.symbol IS NULL THEN 'inserted'
            WHEN i IS DISTINCT FROM s THEN 'updated'
            ELSE 'unchanged' END AS action
FROM incoming AS i
LEFT JOIN stored AS s ON i.symbol = s.symbol AND i.date = s.date
UNION ALL
SELECT *, 'unchanged' FROM stored ANTI JOIN incoming USING (symbol, date)
