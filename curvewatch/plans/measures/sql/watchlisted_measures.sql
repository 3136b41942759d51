SELECT
  country, measure, date_start, rule,
  regexp_matches(measure, pattern) AS by_name,
  coalesce(date_start BETWEEN first_day AND final_day, false) AS by_date
FROM parsed_measures
JOIN (
  VALUES ('masks', 'Mask|mask', DATE '2020-07-27', DATE '2020-08-01'),
         ('closures', 'Closure', DATE '2020-04-01', DATE '2020-04-20'),
         ('gatherings', 'Cap[0-9]+', NULL, NULL)
) rules(rule, pattern, first_day, final_day)
  ON regexp_matches(measure, pattern) OR date_start BETWEEN first_day AND final_day
