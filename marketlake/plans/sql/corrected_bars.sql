SELECT * FROM ($late_corrections)
UNION ALL
SELECT *, NULL FROM ($clean_bars) ANTI JOIN ($late_corrections) USING (symbol, date)
