WITH responses AS (
  SELECT response_id, requested, (fetched_at AT TIME ZONE 'Asia/Kolkata')::DATE AS run_date,
         coalesce(len(bar_times), 0) = 0 OR coalesce(len(series), 0) = 0 AS is_empty
  FROM quote_responses
), loads AS (
  SELECT DISTINCT 'daily' AS job, run_date FROM responses WHERE run_date IN ($session_dates)
  UNION ALL
  SELECT 'backfill', DATE '2024-04-05'
), bars AS (
  SELECT 'daily' AS job, run_date, ticker, count_if(bar_time::DATE = run_date) AS in_range
  FROM ($unpivot_quotes) JOIN responses USING (response_id) GROUP BY ALL
  UNION ALL
  SELECT 'backfill', DATE '2024-04-05', ticker,
         count_if((bar_ts AT TIME ZONE 'Asia/Kolkata')::DATE BETWEEN '2019-04-05' AND '2024-04-05')
  FROM quote_feed GROUP BY ticker
), asked AS (
  SELECT run_date, ticker, bool_and(is_empty) AS all_empty
  FROM (SELECT *, unnest(requested) AS ticker FROM responses) GROUP BY ALL
)
SELECT job, run_date, symbol,
       CASE WHEN bars.ticker IS NOT NULL THEN 'out_of_range'
            WHEN job = 'daily' AND all_empty IS NULL THEN 'not_requested'
            WHEN job = 'daily' AND all_empty THEN 'failed_response'
            ELSE 'absent' END AS reason
FROM (SELECT DISTINCT job, run_date, symbol, symbol || '.NS' AS ticker FROM loads, listings)
LEFT JOIN bars USING (job, run_date, ticker)
LEFT JOIN asked USING (run_date, ticker)
WHERE symbol IS NOT NULL AND coalesce(in_range, 0) = 0
