WITH asked AS (
  SELECT response_id, unnest(requested) AS ticker,
         (fetched_at AT TIME ZONE 'Asia/Kolkata')::DATE AS run_date,
         coalesce(len(bar_times), 0) = 0 OR coalesce(len(series), 0) = 0 AS empty_response
  FROM quote_responses
), answered AS ($unpivot_quotes)
SELECT DISTINCT *
FROM asked
ANTI JOIN answered USING (response_id, ticker)
WHERE ticker IS NOT NULL
