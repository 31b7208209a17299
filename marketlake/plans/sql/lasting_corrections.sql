WITH corrected AS ($corrected_bars), daily AS (
  WITH history AS (SELECT * FROM corrected WHERE date >= '2023-09-22')
  SELECT 'daily' AS run, * FROM ($indicators) WHERE date = '2024-04-09'
), rebuilt AS (
  WITH history AS (SELECT * FROM corrected)
  SELECT 'backfill' AS run, * FROM ($indicators)
)
SELECT run, date, symbol, quote_id, runs.* EXCLUDE (run, date, symbol, year, month, day)
FROM (FROM daily UNION ALL FROM rebuilt) AS runs
JOIN corrected USING (symbol, date)
