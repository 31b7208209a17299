WITH judged AS (
  SELECT fetched_at,
         (ends_with(ticker, '.NS') AND bar_ts IS NOT NULL AND NOT isnan(close_price)) IS TRUE
           AS usable,
         (fetched_at AT TIME ZONE 'Asia/Kolkata')::DATE
           > (bar_ts AT TIME ZONE 'Asia/Kolkata')::DATE AS after_its_day
  FROM quote_feed
)
SELECT to_timestamp((floor(epoch(fetched_at) / 900) - range) * 900) AS window_start,
       count(*) AS deliveries, count(*) FILTER (NOT usable) AS unusable,
       count(*) FILTER (usable AND after_its_day) AS late
FROM judged, range(4)
GROUP BY ALL
