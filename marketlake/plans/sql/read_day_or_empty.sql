SELECT * FROM ($raw_bars) WHERE bar_time::DATE BETWEEN '2024-04-01' AND '2024-04-07'
