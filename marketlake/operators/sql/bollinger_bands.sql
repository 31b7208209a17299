SELECT symbol, date, count(*) OVER w::INT AS frame_bars, avg(close) OVER w AS sma_20,
       stddev_samp(close) OVER w AS std_20,
       sma_20 + 2 * std_20 AS bollinger_upper, sma_20 - 2 * std_20 AS bollinger_lower,
       4 * std_20 / nullif(sma_20, 0) AS band_width
FROM ($clean_bars)
WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING)
