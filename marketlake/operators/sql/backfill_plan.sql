WITH days AS (
  SELECT bar_time::DATE AS date, count(*) AS bars FROM ($five_year_history) GROUP BY ALL
)
SELECT date, row_number() OVER w::INT AS n, bars,
       strftime(date, 'bronze/stocks/year=%Y/month=%m/day=%d/data.parquet') AS target_key,
       if(files IS NULL, 'write', 'skip') AS action,
       (count(*) OVER w - count(files) OVER w)::INT AS dates_written,
       count(files) OVER w::INT AS dates_skipped
FROM days
LEFT JOIN ($stored_dates) USING (date)
WINDOW w AS (ORDER BY date)
