WITH silver AS ($silver_backfill)
SELECT * FROM ($crosses)
