WITH entries AS ($list_entries), members AS (
  SELECT 'daily' AS job, (n - 1) // 100 + 1 AS batch, symbol,
         symbol IN (SELECT symbol FROM ($same_day_bars) WHERE bar_time::DATE = '2024-04-05') AS found
  FROM entries
  UNION ALL
  SELECT 'backfill', (n - 1) // 50 + 1, symbol, symbol IN (SELECT symbol FROM ($five_year_history))
  FROM entries
)
SELECT job, batch, count(*)::INT AS requested,
       count(DISTINCT symbol) FILTER (found)::INT AS returned, requested - returned AS failed
FROM members
GROUP BY job, batch
