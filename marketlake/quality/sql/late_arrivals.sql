WITH delays AS (
  SELECT symbol, date, greatest(min(fetch_date) - date, 0) AS delay
  FROM ($usable_quotes)
  WHERE is_closing
  GROUP BY symbol, date
)
SELECT date, count(*) AS symbols, count(*) FILTER (delay > 0) AS late_symbols,
       late_symbols / symbols AS late_share, max(delay)::INT AS max_delay_days
FROM delays
GROUP BY date
