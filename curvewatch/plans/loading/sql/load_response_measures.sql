SELECT
  country, measure, date_start, date_end,
  CASE WHEN date_start IS NULL THEN 'bad_start' WHEN is_open THEN 'open' WHEN date_end IS NULL THEN 'bad_end'
       WHEN date_end < date_start THEN 'inverted' ELSE 'closed' END AS status
FROM parsed_measures
