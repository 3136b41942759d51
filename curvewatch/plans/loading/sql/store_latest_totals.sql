SELECT location AS country, date AS as_of, total_cases AS cases FROM locations_by_latest_total
