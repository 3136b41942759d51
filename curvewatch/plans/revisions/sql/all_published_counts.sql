SELECT location, date, new_cases FROM clean_cases
UNION ALL
SELECT location, date, new_cases FROM clean_revisions WHERE NOT withdrawn
