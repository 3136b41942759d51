SELECT measure, min(date) AS first_date, max(date) AS last_date FROM measure_days GROUP BY measure
