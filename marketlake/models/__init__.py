"""Models trained on cleaned bars: forecasts, segments, factors, regimes and anomalies."""
