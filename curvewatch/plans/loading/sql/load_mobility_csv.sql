SELECT * FROM parsed_release_lines WHERE status = 'ok'
UNION ALL BY NAME
SELECT line_id, release_date, status FROM parsed_release_lines WHERE status <> 'ok'
