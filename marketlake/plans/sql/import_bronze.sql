WITH imported AS (
  SELECT 'typed' AS origin, bar_time::DATE AS date, symbol, open_price AS open, high_price AS high,
         low_price AS low, close_price AS close, adj_close, volume, dividends, stock_splits,
         0 AS unreadable
  FROM bronze_bars
  UNION ALL
  SELECT 'text', * EXCLUDE (fields_given),
         (fields_given - list_count(
           [year(bar_time), open, high, low, close, adj_close, volume, dividends, stock_splits]
         ))::INT
  FROM ($parsed_text_bars)
)
SELECT origin, if(date IS NULL, 'undated', 'stored') AS route, * EXCLUDE (origin) FROM imported
