WITH silver AS (
  SELECT * FROM ($numbered_silver) WHERE isfinite(adj_close) AND adj_close > 0
), starts AS (
  SELECT *, unnest([1, 5, 20]) AS horizon,
         CASE WHEN close > bollinger_upper + 1e-6 THEN 'above'
              WHEN close < bollinger_lower - 1e-6 THEN 'below'
              ELSE 'inside' END AS side
  FROM silver
  WHERE n >= 20 AND isfinite(bollinger_upper) AND isfinite(bollinger_lower)
), outcomes AS (
  SELECT side, horizon, later.adj_close / starts.adj_close - 1 AS outcome
  FROM starts
  JOIN silver AS later ON later.symbol = starts.symbol AND later.n = starts.n + horizon
)
SELECT side, horizon, count(*) AS cases, avg(outcome) AS mean_return,
       median(outcome) AS median_return, avg((outcome > 0)::INT) AS up_share
FROM outcomes
GROUP BY ALL
