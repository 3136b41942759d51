SELECT DISTINCT country, measure, date_start AS date FROM parsed_measures WHERE date_start IS NOT NULL
