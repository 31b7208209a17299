WITH events AS (
  SELECT symbol, bar_time::DATE AS date,
         max(stock_splits) FILTER (isfinite(stock_splits) AND stock_splits > 0) AS split,
         max(dividends) FILTER (isfinite(dividends) AND dividends > 0) AS dividend
  FROM bronze_bars
  GROUP BY ALL
), factored AS (
  SELECT *, (SELECT coalesce(product(split), 1) FROM events AS later
             WHERE later.split > 0 AND later.symbol = bars.symbol AND later.date > bars.date
            ) AS split_factor
  FROM ($clean_bars) AS bars
)
SELECT symbol, date, split_factor, close / split_factor AS split_close,
       volume * split_factor AS split_volume, coalesce(dividend, 0) / split_factor AS split_dividend
FROM factored
JOIN events USING (symbol, date)
