SELECT quote_id, ticker[:-4] AS symbol, bar_ts,
       (bar_ts AT TIME ZONE 'Asia/Kolkata')::DATE AS date,
       (bar_ts AT TIME ZONE 'Asia/Kolkata')::TIME = '00:00:00' AS is_closing,
       open_price AS open, high_price AS high, low_price AS low, close_price AS close,
       adj_close, volume, fetched_at,
       (fetched_at AT TIME ZONE 'Asia/Kolkata')::DATE AS fetch_date
FROM quote_feed
WHERE ends_with(ticker, '.NS') AND bar_ts IS NOT NULL AND NOT isnan(close_price)
