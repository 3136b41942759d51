SELECT 'q08' AS question, NULL::VARCHAR AS name, date, n_active AS value FROM peak_measure_days
UNION ALL
SELECT 'q09', continent, date, new_cases FROM daily_cases_in_envelope
UNION ALL
SELECT 'q10', location, NULL, max(consecutive_zero_cases) AS longest
FROM enrich_case_series
WHERE total_cases >= 50
GROUP BY location
HAVING longest >= 14
UNION ALL
SELECT DISTINCT 'q11', location, NULL, NULL
FROM enrich_case_series
WHERE total_cases >= 50 AND consecutive_zero_cases > 14 AND total_cases_7_days > 50
