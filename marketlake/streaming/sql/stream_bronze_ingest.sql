SELECT DISTINCT quote_id, ticker, (bar_ts AT TIME ZONE 'Asia/Kolkata')::DATE AS date,
       close_price AS close, volume,
       CASE WHEN ticker IS NULL OR bar_ts IS NULL THEN 'invalid'
            WHEN NOT EXISTS (FROM listings WHERE symbol || '.NS' = ticker) THEN 'unlisted'
            WHEN (fetched_at AT TIME ZONE 'Asia/Kolkata')::DATE <> date THEN 'late'
            ELSE 'bronze' END AS route
FROM quote_feed
