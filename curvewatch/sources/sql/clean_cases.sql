SELECT DISTINCT
  location,
  nullif(continent, '') AS continent,
  date,
  CASE WHEN NOT isnan(new_cases) THEN new_cases::BIGINT END AS new_cases,
  total_cases,
  CASE WHEN regexp_full_match(total_tests, '[0-9]{1,15}([.]0)?') THEN total_tests::DOUBLE::BIGINT END AS total_tests
FROM case_reports
