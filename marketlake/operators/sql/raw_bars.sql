SELECT bar_time, symbol, open_price AS open, high_price AS high, low_price AS low,
       close_price AS close, adj_close, volume
FROM bronze_bars
