WITH corrections AS ($late_corrections), history AS ($corrected_bars)
SELECT *
FROM ($indicators) AS silver
WHERE date >= (SELECT min(date) FROM corrections WHERE corrections.symbol = silver.symbol)
