SELECT country, measure, date_start, coalesce(date_end, DATE '2020-08-01') AS date_end
FROM parsed_measures p
WHERE date_start IS NOT NULL AND (is_open OR p.date_end IS NOT NULL)
