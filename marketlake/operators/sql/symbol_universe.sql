SELECT n AS position, symbol, symbol || '.NS' AS ticker,
       (n + 99) // 100 AS daily_batch, (n + 49) // 50 AS backfill_batch
FROM ($list_entries)
