SELECT symbol, to_timestamp(floor(epoch(bar_ts) / 900) * 900) AS window_start,
       first(close ORDER BY bar_ts, quote_id) AS open, max(close) AS high, min(close) AS low,
       last(close ORDER BY bar_ts, quote_id) AS close,
       count(DISTINCT quote_id) AS quotes, max(volume) AS day_volume
FROM ($usable_quotes)
WHERE NOT is_closing
GROUP BY ALL
