SELECT count(*) AS n_days, min(n_locations) AS fewest, max(n_locations) AS most
FROM reports_per_day
WHERE n_locations > 0
