WITH neighbours AS (
  SELECT *, lag(close) OVER w AS a, lead(close) OVER w AS b
  FROM ($clean_bars)
  WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
SELECT symbol, date,
       (a > 0 AND b > 0 AND (close > 20 * a AND close > 20 * b OR close < a / 20 AND close < b / 20))
         IS TRUE AS spike
FROM neighbours
