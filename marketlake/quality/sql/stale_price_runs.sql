WITH islands AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date)
            - row_number() OVER (PARTITION BY symbol, close ORDER BY date) AS island
  FROM ($clean_bars)
)
SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(*)::INT AS bars, close,
       count(*) FILTER (volume > 0)::INT AS traded_bars
FROM islands
GROUP BY symbol, close, island
HAVING count(*) >= 5
