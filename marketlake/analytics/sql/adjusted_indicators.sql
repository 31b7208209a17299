WITH history AS (SELECT * REPLACE (price AS close) FROM ($priced_bars))
SELECT symbol, date, adj_close, sma_20, sma_50, sma_200, ema_12, ema_26, macd, macd_signal,
       macd_histogram, rsi_14, bollinger_upper, bollinger_lower, daily_return
FROM ($indicators)
