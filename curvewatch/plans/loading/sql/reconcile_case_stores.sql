WITH days AS (
  SELECT
    location,
    c.date IS NOT NULL AS in_table,
    d.date IS NOT NULL AS in_documents,
    c.new_cases IS NOT DISTINCT FROM d.new_cases AND c.total_cases IS NOT DISTINCT FROM d.total_cases AS agree
  FROM clean_cases c FULL JOIN current_case_documents d USING (location, date)
)
SELECT
  location,
  count(*) FILTER (in_table AND in_documents AND agree) AS days_equal,
  count(*) FILTER (in_table AND in_documents AND NOT agree) AS days_differing,
  count(*) FILTER (NOT in_documents) AS days_table_only,
  count(*) FILTER (NOT in_table) AS days_documents_only
FROM days
GROUP BY location
