SELECT date, count(*) AS members, avg(r) AS mean_return, stddev_samp(r) AS dispersion,
       100 * exp(sum(avg(r)) OVER (ORDER BY date)) AS level
FROM ($log_returns)
GROUP BY date
