SELECT location FROM clean_cases
EXCEPT
SELECT location FROM clean_cases WHERE total_tests > 0
ORDER BY location
