SELECT symbol, date, lead(close) OVER w > close AS went_up
FROM ($clean_bars)
WINDOW w AS (PARTITION BY symbol ORDER BY date)
QUALIFY row_number() OVER w >= 20 AND went_up IS NOT NULL AND date >= '2024-01-01'
