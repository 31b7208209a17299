WITH to_clean AS (
  SELECT *, ticker[:-4] AS symbol
  FROM ($unpivot_quotes)
  JOIN quote_responses USING (response_id)
  WHERE bar_time::DATE < (fetched_at AT TIME ZONE 'Asia/Kolkata')::DATE
    AND bar_time::DATE IN ($session_dates)
    AND ticker IN (SELECT symbol || '.NS' FROM listings)
)
SELECT * FROM ($cleaning) ANTI JOIN ($clean_bars) USING (symbol, date)
