WITH steps AS (
  SELECT symbol, date AS earlier, lead(date) OVER (PARTITION BY symbol ORDER BY date) AS later
  FROM ($clean_bars)
), calendar AS (
  SELECT date, NOT EXISTS (FROM bronze_bars WHERE bar_time::DATE = date) AS is_absent
  FROM ($session_dates)
)
SELECT symbol, min(date) AS gap_start, max(date) AS gap_end, count(*)::INT AS sessions,
       count(*) FILTER (is_absent)::INT AS whole_days
FROM steps
JOIN calendar ON date > earlier AND date < later
GROUP BY symbol, earlier
