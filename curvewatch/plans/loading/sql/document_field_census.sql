WITH RECURSIVE lines AS (
  SELECT line_id, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS value
  FROM case_documents
), nested AS (
  SELECT line_id, '' AS path, value FROM lines
  UNION ALL
  SELECT
    line_id,
    n.path || '/' || if(json_type(n.value) = 'ARRAY', '~', replace(replace(e.key, '~', '~0'), '/', '~1')),
    e.value
  FROM nested n, json_each(n.value) e
  WHERE json_type(n.value) IN ('OBJECT', 'ARRAY')
), found AS (
  SELECT
    path,
    CASE WHEN path = '' AND value IS NULL THEN 'malformed' WHEN json_type(value) = 'VARCHAR' THEN 'string'
         WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE coalesce(lower(json_type(value)), 'null') END AS type,
    count(DISTINCT line_id) AS n_lines,
    min(line_id) AS first_line_id
  FROM nested
  GROUP BY ALL
), declared(path, type, status) AS (
  SELECT *, 'declared'
  FROM (VALUES ('', 'object'), ('/location', 'string'), ('/continent', 'string'), ('/date', 'object'),
               ('/date/$date', 'string'), ('/new_cases', 'number'), ('/total_cases', 'number'),
               ('/total_tests', 'number'))
)
SELECT
  path,
  type,
  coalesce(status, if(path IN (SELECT path FROM declared), 'other_type', 'undeclared')) AS status,
  coalesce(n_lines, 0) AS n_lines,
  first_line_id
FROM found FULL JOIN declared USING (path, type)
