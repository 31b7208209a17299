WITH steps AS (
  SELECT symbol, date, ln(volume) AS y, ln(lag(volume) OVER (PARTITION BY symbol ORDER BY date)) AS x
  FROM ($clean_bars)
  WHERE volume > 0
  QUALIFY x IS NOT NULL
), lines AS (
  SELECT symbol, count(*)::INT AS pairs, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
  FROM steps
  GROUP BY symbol
  HAVING count(*) >= 30 AND min(x) < max(x)
)
SELECT symbol, pairs, intercept, slope, sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse,
       exp(intercept + slope * arg_max(y, date)) AS next_volume
FROM lines
JOIN steps USING (symbol)
GROUP BY symbol, pairs, intercept, slope
