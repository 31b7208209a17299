WITH history AS ($clean_bars)
SELECT * FROM ($indicators)
