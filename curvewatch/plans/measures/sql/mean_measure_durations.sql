SELECT measure, avg(date_end - date_start + 1) AS mean_days FROM measure_intervals GROUP BY measure
