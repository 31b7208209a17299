WITH runs AS (
  SELECT run_id, (fired_at AT TIME ZONE 'Asia/Kolkata')::DATE AS as_of FROM run_requests
)
SELECT run_id, as_of, max(date) AS last_session, coalesce(max(date) = as_of, false) AS traded
FROM runs
LEFT JOIN ($session_dates) ON date <= as_of
GROUP BY run_id, as_of
