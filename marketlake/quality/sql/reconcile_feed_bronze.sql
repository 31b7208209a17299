SELECT symbol, date,
       CASE WHEN b.close IS NULL THEN 'feed_only'
            WHEN f.close IS NULL THEN 'bronze_only'
            ELSE 'differs' END AS status,
       f.close AS feed_close, b.close AS bronze_close,
       f.volume AS feed_volume, b.volume AS bronze_volume
FROM ($latest_versions) AS f
FULL JOIN ($clean_bars) AS b USING (symbol, date)
WHERE f.close IS DISTINCT FROM b.close OR f.volume IS DISTINCT FROM b.volume
