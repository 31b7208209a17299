SELECT * FROM ($listed_history) WHERE bar_time >= '2019-04-05'
