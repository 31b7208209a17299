SELECT *,
       CASE WHEN bar_time IS NULL THEN 'no_date'
            WHEN symbol IS NULL THEN 'no_symbol'
            WHEN close IS NULL OR isnan(close) THEN 'no_close'
            WHEN row_number() OVER w > 1 THEN 'duplicate' END AS reason
FROM ($raw_bars)
WINDOW w AS (
  PARTITION BY symbol, bar_time::DATE, isnan(close)
  ORDER BY volume DESC NULLS LAST, close DESC, adj_close DESC NULLS LAST, open DESC NULLS LAST,
           high DESC NULLS LAST, low DESC NULLS LAST, bar_time DESC
)
QUALIFY reason IS NOT NULL
