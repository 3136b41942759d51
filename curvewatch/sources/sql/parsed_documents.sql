WITH objects AS (
  SELECT line_id, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS doc
  FROM case_documents
), fields AS (
  SELECT
    line_id,
    doc,
    CASE WHEN json_type(doc, '/location') = 'VARCHAR' THEN nullif(doc ->> '/location', '') END AS location,
    CASE WHEN json_type(doc, '/continent') = 'VARCHAR' THEN nullif(doc ->> '/continent', '') END AS continent,
    try_cast(
      regexp_extract(doc ->> '/date/$date', '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)$')
      AS TIMESTAMPTZ
    ) AS instant,
    list_transform(
      ['/new_cases', '/total_cases', '/total_tests'],
      lambda path: try_cast(regexp_extract(json_extract_string(doc, path), '^(-?\d+)(\.0+)?$', 1) AS BIGINT)
    ) AS counts
  FROM objects
)
SELECT
  line_id,
  CASE WHEN doc IS NULL THEN 'malformed' WHEN location IS NULL THEN 'no_location'
       WHEN instant IS NULL THEN 'no_date' ELSE 'ok' END AS status,
  location,
  continent,
  make_timestamp(epoch_us(instant))::DATE AS date,
  counts[1] AS new_cases,
  counts[2] AS total_cases,
  counts[3] AS total_tests
FROM fields
