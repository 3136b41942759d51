SELECT DISTINCT *
FROM (
  SELECT * EXCLUDE (level) FROM clean_mobility
  UNION ALL BY NAME
  SELECT * EXCLUDE (line_id, status) FROM parsed_release_lines WHERE status = 'ok'
)
QUALIFY rank() OVER (
  PARTITION BY country_region, sub_region_1, sub_region_2, date ORDER BY release_date DESC NULLS LAST
) = 1
