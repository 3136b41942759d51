SELECT 'case_reports' AS source, location AS name, count(*) AS n_rows FROM case_reports GROUP BY location
UNION ALL
SELECT 'response_measures', country, count(*) FROM response_measures GROUP BY country
UNION ALL
SELECT 'mobility_reports', country_region, count(*) FROM mobility_reports GROUP BY country_region
