SELECT
  country_region,
  nullif(sub_region_1, '') AS sub_region_1,
  nullif(sub_region_2, '') AS sub_region_2,
  date,
  CASE WHEN sub_region_2 <> '' THEN 'district' WHEN sub_region_1 <> '' THEN 'region' ELSE 'national' END AS level,
  try_cast(regexp_extract(COLUMNS('(.*)_percent_change_from_baseline'), '^-?[0-9]{1,9}$') AS INT) AS '\1'
FROM (SELECT DISTINCT * FROM mobility_reports)
