SELECT *
FROM ($same_day_bars)
WHERE bar_time::DATE = '2024-04-05' AND bar_time::DATE IN ($session_dates)
