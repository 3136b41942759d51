SELECT * FROM (SELECT notice_id, country, response_measure AS measure, unnest(datevar) AS date FROM measure_notices)
WHERE date IS NOT NULL
