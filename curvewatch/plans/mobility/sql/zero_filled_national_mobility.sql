SELECT
  country_region,
  date,
  CASE WHEN NOT regexp_full_match(COLUMNS('(.*)_percent_change_from_baseline'), '-?[0-9]{1,9}') THEN 0
       ELSE try_cast(COLUMNS('(.*)_percent_change_from_baseline') AS INT) END AS '\1'
FROM (SELECT DISTINCT * FROM mobility_reports WHERE concat(sub_region_1, sub_region_2) = '')
