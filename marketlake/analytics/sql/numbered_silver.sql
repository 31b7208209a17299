SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS n FROM ($silver_backfill)
