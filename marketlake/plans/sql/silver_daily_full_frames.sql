SELECT * FROM ($silver_backfill) WHERE date BETWEEN '2024-04-01' AND '2024-04-05'
