WITH listed AS (
  SELECT symbol, count(*) AS entries FROM listings WHERE symbol IS NOT NULL GROUP BY symbol
), loaded AS (
  SELECT symbol, count(*) AS dates, max(date) AS last_date
  FROM ($clean_bars)
  WHERE date <= '2024-04-05'
  GROUP BY symbol
), known AS (
  SELECT *, translate(trim(symbol, ' ' || chr(160)),
                      'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS spelling
  FROM listed FULL JOIN loaded USING (symbol)
)
SELECT symbol, coalesce(entries, 0) AS times_listed, coalesce(dates, 0) AS bars, last_date,
       CASE WHEN entries IS NULL THEN 'unlisted'
            WHEN dates IS NULL THEN 'never_loaded'
            WHEN last_date = '2024-04-05' THEN 'current'
            ELSE 'silent' END AS status,
       (SELECT min(other.symbol) FROM known AS other
        WHERE known.entries IS NULL AND other.entries > 0 AND other.spelling = known.spelling
       ) AS near_match
FROM known
