WITH to_clean AS ($raw_bars)
SELECT * FROM ($cleaning)
