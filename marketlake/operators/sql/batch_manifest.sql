SELECT batch_size, (n - 1) // batch_size + 1 AS batch, count(*)::INT AS symbols,
       string_agg(symbol || '.NS', ' ' ORDER BY n) AS tickers
FROM ($list_entries), (VALUES (100), (50)) AS sizes(batch_size)
GROUP BY ALL
