SELECT country, date_start, date_end, row_number() OVER (ORDER BY country, date_start, date_end) AS number
FROM dated_measures JOIN european_countries USING (country)
WHERE measure = 'MasksMandatory'
