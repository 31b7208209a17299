WITH to_clean AS ($parsed_text_bars)
SELECT * FROM ($cleaning)
