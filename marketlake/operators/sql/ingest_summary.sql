WITH entries AS ($list_entries), loaded AS ($same_day_bars), days AS (
  SELECT DISTINCT (fetched_at AT TIME ZONE 'Asia/Kolkata')::DATE AS run_date FROM quote_responses
), counted AS (
  SELECT run_date, run_date IN ($session_dates) AS traded,
         (SELECT count(DISTINCT ((n - 1) // 100, symbol)) FROM entries JOIN loaded USING (symbol)
          WHERE bar_time::DATE = run_date) AS found,
         (SELECT count(*) FROM entries) AS listed,
         (SELECT count(*) FROM loaded WHERE bar_time::DATE = run_date) AS bars
  FROM days
)
SELECT run_date, traded, if(traded, found, 0) AS succeeded, if(traded, listed - found, 0) AS failed,
       if(traded, listed, 0) AS total, if(traded, bars, 0) AS rows_written
FROM counted
