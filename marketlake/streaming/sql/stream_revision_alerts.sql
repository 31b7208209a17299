WITH closing AS (SELECT DISTINCT * FROM ($usable_quotes) WHERE is_closing)
SELECT a.quote_id AS old_id, b.quote_id AS new_id, symbol, date,
       a.close AS old_close, b.close AS new_close
FROM closing AS a
JOIN closing AS b USING (symbol, date)
WHERE a.close <> b.close
  AND b.fetched_at > a.fetched_at AND b.fetched_at <= a.fetched_at + INTERVAL 120 HOURS
