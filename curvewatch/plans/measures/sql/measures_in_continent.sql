SELECT country, response_measure AS measure, date_start, date_end
FROM response_measures JOIN european_countries USING (country)
