WITH entries AS (
  SELECT response_id, requested, unnest(series) AS entry, generate_subscripts(series, 1) AS place
  FROM quote_responses
), fields AS (
  SELECT response_id, entry.field_name AS field, entry.cells AS cells,
         coalesce(entry.ticker, CASE WHEN len(requested) = 1 THEN requested[1] END) AS ticker
  FROM entries
  WHERE entry IS NOT NULL AND ticker IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY response_id, ticker, field ORDER BY place) = 1
), times AS (
  SELECT response_id, unnest(bar_times) AS bar_ts, generate_subscripts(bar_times, 1) AS i
  FROM quote_responses
), picked AS (
  SELECT *, if(isnan(cells[i]), NULL, cells[i]) AS cell FROM fields JOIN times USING (response_id)
)
SELECT response_id, ticker, i::INT AS bar_index, bar_ts AT TIME ZONE 'Asia/Kolkata' AS bar_time,
       max(cell) FILTER (field = 'Open') AS open,
       max(cell) FILTER (field = 'High') AS high,
       max(cell) FILTER (field = 'Low') AS low,
       max(cell) FILTER (field = 'Close') AS close,
       max(cell) FILTER (field = 'Adj Close') AS adj_close,
       try_cast(trunc(max(cell) FILTER (field = 'Volume')) AS BIGINT) AS volume
FROM picked
GROUP BY ALL
