SELECT min(date) AS start_date, max(date) AS end_date, n_active
FROM (SELECT *, date - (row_number() OVER (ORDER BY date))::INT AS island FROM peak_measure_days)
GROUP BY island, n_active
