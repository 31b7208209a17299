WITH levels AS ($index_levels), paired AS (
  SELECT symbol, stock.date, r, ln(later.level / earlier.level) AS m
  FROM ($log_returns) AS stock
  JOIN levels AS later ON later.date = stock.date
  JOIN levels AS earlier ON earlier.date = stock.previous_date
)
SELECT symbol, date, count(*) OVER w::INT AS returns,
       stddev_samp(r) OVER w * sqrt(252) AS volatility,
       CASE WHEN min(m) OVER w < max(m) OVER w THEN regr_slope(r, m) OVER w END AS beta
FROM paired
WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS 59 PRECEDING)
QUALIFY count(*) OVER w >= 20
