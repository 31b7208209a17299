-- The leader boards of any relation named silver.
WITH entries AS (
  SELECT date, 'gainers' AS board, symbol, daily_return AS value FROM silver WHERE daily_return > 0
  UNION ALL
  SELECT date, 'losers', symbol, daily_return FROM silver WHERE daily_return < 0
  UNION ALL
  SELECT date, 'volume', symbol, volume_ratio FROM silver WHERE volume_ratio > 0
)
SELECT date, board, row_number() OVER w::INT AS rank, symbol, value
FROM entries
WHERE isfinite(value)
WINDOW w AS (PARTITION BY date, board ORDER BY abs(round(value, 9)) DESC, symbol)
QUALIFY rank <= 10
