SELECT location, date, total_tests FROM clean_cases WHERE total_tests IS NOT NULL
