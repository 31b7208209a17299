WITH history AS (SELECT * FROM ($clean_bars) WHERE date >= '2023-09-18')
SELECT * FROM ($indicators) WHERE date = '2024-04-05'
