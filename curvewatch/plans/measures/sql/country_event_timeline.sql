SELECT country, date_start AS date, 'measure_start' AS event, measure, NULL::BIGINT AS cases
FROM parsed_measures WHERE date_start IS NOT NULL
UNION ALL SELECT country, date_end, 'measure_end', measure, NULL FROM parsed_measures WHERE date_end IS NOT NULL
UNION ALL SELECT location, date, 'correction', NULL, new_cases FROM downward_corrections
UNION ALL SELECT location, first_date, 'threshold', NULL, total_cases FROM d_days
