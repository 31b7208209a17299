WITH combined AS (
  SELECT *, 'typed' AS origin FROM ($clean_bars)
  UNION ALL
  SELECT *, 'text' FROM ($clean_text_bars)
)
SELECT *
FROM combined
QUALIFY row_number() OVER (
  PARTITION BY symbol, date
  ORDER BY volume DESC NULLS LAST, close DESC, adj_close DESC NULLS LAST, open DESC NULLS LAST,
           high DESC NULLS LAST, low DESC NULLS LAST, origin = 'text'
) = 1
