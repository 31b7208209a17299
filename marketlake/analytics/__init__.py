"""Analytics on cleaned bars: time series, signals, market views, risk and correlation."""
