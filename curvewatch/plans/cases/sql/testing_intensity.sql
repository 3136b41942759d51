SELECT location AS country, date, total_tests / total_cases AS tests_per_case FROM clean_cases WHERE total_cases > 0
