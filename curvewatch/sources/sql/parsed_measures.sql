SELECT
  country,
  response_measure AS measure,
  CASE WHEN regexp_full_match(m.date_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND m.date_start >= '0001'
       THEN try_cast(m.date_start AS DATE) END AS date_start,
  CASE WHEN regexp_full_match(m.date_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND m.date_end >= '0001'
       THEN try_cast(m.date_end AS DATE) END AS date_end,
  coalesce(m.date_end, '') IN ('', 'NA') AS is_open,
  m.date_start AS raw_date_start,
  m.date_end AS raw_date_end
FROM response_measures m
