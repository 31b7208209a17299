SELECT symbol, date, max(close) OVER frame AS high_52w, min(close) OVER frame AS low_52w,
       (max(struct_pack(close, date)) OVER frame).date AS high_date,
       coalesce(close > max(close) OVER earlier, false) AS new_high,
       coalesce(close < min(close) OVER earlier, false) AS new_low
FROM ($clean_bars)
WINDOW frame AS (PARTITION BY symbol ORDER BY date RANGE INTERVAL 364 DAYS PRECEDING),
       earlier AS (PARTITION BY symbol ORDER BY date
                   RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
