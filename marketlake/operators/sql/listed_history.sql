SELECT bar_ts AT TIME ZONE 'Asia/Kolkata' AS bar_time, ticker[:-4] AS symbol,
       if(isnan(open_price), NULL, open_price) AS open,
       if(isnan(high_price), NULL, high_price) AS high,
       if(isnan(low_price), NULL, low_price) AS low,
       if(isnan(close_price), NULL, close_price) AS close,
       if(isnan(adj_close), NULL, adj_close) AS adj_close,
       volume
FROM quote_feed
WHERE ticker IN (SELECT symbol || '.NS' FROM listings) AND bar_time::DATE <= '2024-04-05'
