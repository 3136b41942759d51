SELECT measure, date, count(*) AS n_active FROM measure_days
GROUP BY measure, date
QUALIFY rank() OVER (PARTITION BY measure ORDER BY n_active DESC) = 1
