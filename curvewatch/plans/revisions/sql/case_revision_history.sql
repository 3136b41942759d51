WITH versions AS (
  SELECT
    location, date,
    row_number() OVER (PARTITION BY location, date ORDER BY issued_at, revision_id)::INT AS version,
    revision_id, issued_at AS valid_from, new_cases, total_cases, withdrawn
  FROM clean_revisions
  UNION ALL
  SELECT location, date, 0, NULL, NULL, new_cases, total_cases, false
  FROM clean_cases SEMI JOIN clean_revisions USING (location, date)
)
SELECT
  location, date, version, revision_id, valid_from,
  lead(valid_from) OVER (PARTITION BY location, date ORDER BY version) AS valid_to,
  new_cases, total_cases, withdrawn
FROM versions
