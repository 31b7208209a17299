WITH shape AS (
  SELECT level, row_number() OVER (ORDER BY date DESC) - 1 AS back
  FROM ($index_levels)
  WHERE date <= '2024-04-05'
  QUALIFY back < 20
), bars AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS n FROM ($priced_bars)
), stretches AS (
  SELECT symbol, max(date) AS end_date, corr(price, level) AS correlation
  FROM bars, shape
  GROUP BY symbol, n + back
  HAVING count(*) = 20 AND min(price) < max(price) AND min(level) < max(level)
)
SELECT row_number() OVER (ORDER BY round(correlation, 9) DESC, symbol, end_date)::INT AS rank, *
FROM stretches
QUALIFY rank <= 100
