-- Each run has a lookback of its own, so a symbol and a run date together make one history.
WITH to_clean AS (
  SELECT * FROM ($raw_bars) WHERE bar_time < '2024-04-01'
  UNION ALL
  SELECT * FROM ($same_day_bars)
  WHERE bar_time::DATE BETWEEN '2024-04-01' AND '2024-04-07' AND bar_time::DATE IN ($session_dates)
), history AS (
  SELECT * REPLACE (struct_pack(name := symbol, run := as_of) AS symbol)
  FROM ($cleaning)
  JOIN (SELECT DATE '2024-04-01' + range::INT AS as_of FROM range(7))
    ON date BETWEEN as_of - 200 AND as_of
)
SELECT * REPLACE (symbol.name AS symbol) FROM ($indicators) WHERE date = symbol.run
