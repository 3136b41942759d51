WITH used AS (
  SELECT 'response_measures' AS source, country AS name, count(*) AS n_rows FROM response_measures GROUP BY country
  UNION ALL
  SELECT 'mobility_reports', country_region, count(*) FROM mobility_reports GROUP BY country_region
), known AS (
  SELECT DISTINCT location FROM case_reports
)
SELECT
  *,
  (SELECT min(location) FROM known
   WHERE lower(nfc_normalize(trim(location, ' '))) = lower(nfc_normalize(trim(name, ' ')))) AS suggestion
FROM used
WHERE name NOT IN (SELECT location FROM known)
