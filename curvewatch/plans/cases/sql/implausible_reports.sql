SELECT * EXCLUDE (continent) FROM clean_cases WHERE new_cases > total_cases
UNION
SELECT * EXCLUDE (continent) FROM clean_cases WHERE new_cases > 0 AND total_tests = 0
