WITH bars AS ($clean_bars), grid AS (
  SELECT symbol, date
  FROM (SELECT symbol, min(date) AS first_date, max(date) AS last_date FROM bars GROUP BY symbol)
  JOIN ($session_dates) ON date BETWEEN first_date AND last_date
)
SELECT grid.symbol, grid.date, bars.date AS source_date, close,
       if(bars.date < grid.date, 0, volume) AS volume, bars.date < grid.date AS filled
FROM grid
ASOF JOIN bars ON grid.symbol = bars.symbol AND grid.date >= bars.date
