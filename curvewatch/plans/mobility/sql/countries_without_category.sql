SELECT country_region FROM mobility_scores WHERE category = 'parks' AND n_readable = 0
