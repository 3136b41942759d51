SELECT replace(measure, 'Closure', '') AS venue, count(DISTINCT country) AS n_countries FROM parsed_measures
WHERE venue <> measure
GROUP BY venue
