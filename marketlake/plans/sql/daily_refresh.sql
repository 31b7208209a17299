WITH loaded AS ($ingest_daily), to_clean AS (
  SELECT * FROM loaded
  UNION ALL
  SELECT * FROM ($raw_bars) WHERE bar_time::DATE NOT IN (SELECT bar_time::DATE FROM loaded)
), history AS (SELECT * FROM ($cleaning) WHERE date >= '2023-09-18')
SELECT * FROM ($indicators) WHERE date = '2024-04-05'
