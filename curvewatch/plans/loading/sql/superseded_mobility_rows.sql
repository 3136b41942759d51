SELECT m.* EXCLUDE (level)
FROM clean_mobility m SEMI JOIN (SELECT * FROM parsed_release_lines WHERE status = 'ok') r
  ON r.country_region = m.country_region AND r.date = m.date
  AND r.sub_region_1 IS NOT DISTINCT FROM m.sub_region_1 AND r.sub_region_2 IS NOT DISTINCT FROM m.sub_region_2
