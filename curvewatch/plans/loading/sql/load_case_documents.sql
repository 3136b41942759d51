SELECT * FROM parsed_documents WHERE status = 'ok'
UNION ALL BY NAME
SELECT line_id, status FROM parsed_documents WHERE status <> 'ok'
