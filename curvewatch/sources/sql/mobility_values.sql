-- One row per distinct mobility row and category.
SELECT
  country_region,
  nullif(sub_region_1, '') AS sub_region_1,
  nullif(sub_region_2, '') AS sub_region_2,
  date,
  concat(sub_region_1, sub_region_2) = '' AS is_national,
  replace(stored_name, '_percent_change_from_baseline', '') AS category,
  raw_text,
  CASE WHEN regexp_full_match(raw_text, '-?[0-9]{1,9}') THEN raw_text::INT END AS change
FROM (SELECT DISTINCT * FROM mobility_reports)
UNPIVOT INCLUDE NULLS (raw_text FOR stored_name IN (COLUMNS('_percent_change_from_baseline$')))
