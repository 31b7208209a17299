SELECT *
FROM ($five_year_history) AS fetched
WHERE NOT EXISTS (FROM bronze_bars WHERE bronze_bars.bar_time::DATE = fetched.bar_time::DATE)
