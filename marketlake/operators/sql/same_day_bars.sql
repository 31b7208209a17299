SELECT bar_time, ticker[:-4] AS symbol, open, high, low, close, adj_close, volume
FROM ($unpivot_quotes)
JOIN quote_responses USING (response_id)
WHERE bar_time::DATE = (fetched_at AT TIME ZONE 'Asia/Kolkata')::DATE
  AND ticker IN (SELECT symbol || '.NS' FROM listings)
