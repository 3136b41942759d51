SELECT location, first_date, d.total_cases AS first_total, l.date AS latest_date, l.total_cases AS latest_total
FROM d_days d JOIN locations_by_latest_total l USING (location)
