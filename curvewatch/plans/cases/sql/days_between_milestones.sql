SELECT location, (high.first_date - low.first_date)::INT AS n_days
FROM first_crossing_days low JOIN first_crossing_days high USING (location)
WHERE low.threshold = 50 AND high.threshold = 10000
