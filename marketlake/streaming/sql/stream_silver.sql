SELECT * FROM ($silver_backfill)
