SELECT raw_date_start AS date_start, count(*) AS n_rows FROM parsed_measures p
WHERE p.date_start IS NULL
GROUP BY raw_date_start
