WITH runs(as_of) AS (VALUES (DATE '2024-04-08'), (DATE '2024-04-09')), to_clean AS (
  SELECT * FROM ($raw_bars) WHERE bar_time < '2024-04-08'
  UNION ALL
  SELECT * FROM ($same_day_bars)
  WHERE bar_time::DATE IN (FROM runs) AND bar_time::DATE IN ($session_dates)
), bars AS ($cleaning), history AS (
  -- The backfill and each evening's lookback are separate histories of a symbol.
  SELECT * REPLACE (struct_pack(name := symbol, run := NULL::DATE) AS symbol)
  FROM bars WHERE date < '2024-04-08'
  UNION ALL
  SELECT bars.* REPLACE (struct_pack(name := symbol, run := as_of) AS symbol)
  FROM bars JOIN runs ON date BETWEEN as_of - 200 AND as_of
), silver AS (
  SELECT * REPLACE (symbol.name AS symbol) FROM ($indicators)
  WHERE date = coalesce(symbol.run, date)
), screens AS (
  SELECT as_of, symbol, date, (as_of - date)::INT AS age_days, close, sma_50, sma_200, rsi_14,
         volume_ratio
  FROM silver JOIN runs ON date <= as_of
  QUALIFY date = max(date) OVER (PARTITION BY as_of, symbol)
), ranks AS (
  SELECT date AS as_of, symbol, min(rank) FILTER (board = 'gainers') AS gainer_rank,
         min(rank) FILTER (board = 'losers') AS loser_rank,
         min(rank) FILTER (board = 'volume') AS volume_rank
  FROM ($board_places) GROUP BY ALL
), crossed AS (
  SELECT date AS as_of, symbol, direction AS macd_cross FROM ($crosses) WHERE kind = 'macd'
)
SELECT screens.*,
       (rank() OVER (day ORDER BY round(rsi_14, 6)) - 1) / count(*) OVER day AS rsi_percentile,
       gainer_rank, loser_rank, volume_rank, macd_cross
FROM screens LEFT JOIN ranks USING (as_of, symbol) LEFT JOIN crossed USING (as_of, symbol)
WINDOW day AS (PARTITION BY as_of)
