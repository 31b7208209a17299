WITH polls AS (
  SELECT ticker, fetched_at, count(DISTINCT quote_id) AS n,
         epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER w) > 1800000000 AS after_pause
  FROM quote_feed
  WHERE ticker IS NOT NULL AND (bar_ts AT TIME ZONE 'Asia/Kolkata')::TIME <> '00:00:00'
  GROUP BY ticker, fetched_at
  WINDOW w AS (PARTITION BY ticker ORDER BY fetched_at)
), numbered AS (
  SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY ticker ORDER BY fetched_at) AS spell
  FROM polls
)
SELECT ticker, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch,
       sum(n)::BIGINT AS quotes
FROM numbered
GROUP BY ticker, spell
