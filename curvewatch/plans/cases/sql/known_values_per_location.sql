SELECT
  location,
  count(*) AS n_reports,
  count(new_cases) AS n_new_cases,
  count(total_cases) AS n_total_cases,
  count(total_tests) AS n_total_tests
FROM clean_cases
GROUP BY location
