SELECT location, first_date, total_cases FROM first_crossing_days WHERE threshold = 20000
