WITH histories AS (
  SELECT symbol, date, -r AS loss,
         list_sort(list(r) OVER (w ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING)) AS past
  FROM ($log_returns)
  WINDOW w AS (PARTITION BY symbol ORDER BY date)
), tails AS (
  SELECT *, past[:ceil(len(past) * (100 - confidence) / 100)::INT] AS tail
  FROM histories, (VALUES (95), (99)) AS levels(confidence)
  WHERE len(past) >= 100
)
SELECT symbol, date, confidence, len(past)::INT AS returns, -tail[-1] AS value_at_risk,
       -list_avg(tail) AS expected_shortfall, loss, loss - value_at_risk > 1e-9 AS breach
FROM tails
