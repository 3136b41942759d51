SELECT location, date, continent, new_cases, total_cases, total_tests
FROM parsed_documents
WHERE line_id IN (SELECT max(line_id) FROM parsed_documents WHERE status = 'ok' GROUP BY location, date)
