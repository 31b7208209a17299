WITH deliveries AS (
  SELECT *
  FROM ($usable_quotes)
  QUALIFY row_number() OVER (PARTITION BY symbol, date, fetched_at ORDER BY quote_id DESC) = 1
), starts AS (
  SELECT *
  FROM deliveries
  WINDOW w AS (PARTITION BY symbol, date ORDER BY fetched_at)
  QUALIFY close IS DISTINCT FROM lag(close) OVER w OR volume IS DISTINCT FROM lag(volume) OVER w
)
SELECT symbol, date, row_number() OVER w::INT AS version, close, volume,
       fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to
FROM starts
WINDOW w AS (PARTITION BY symbol, date ORDER BY fetched_at)
