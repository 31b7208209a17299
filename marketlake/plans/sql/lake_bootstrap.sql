WITH to_clean AS ($listed_history), history AS ($cleaning)
SELECT * FROM ($indicators)
