WITH cells AS (
  SELECT
    country_region, sub_region_1, sub_region_2, date, category,
    count(DISTINCT [raw_text]) > 1 AS in_conflict,
    sum(count(change)) OVER (PARTITION BY country_region, sub_region_1, sub_region_2, category) AS n_readable
  FROM mobility_values
  GROUP BY country_region, sub_region_1, sub_region_2, date, category
)
SELECT
  country_region, sub_region_1, sub_region_2,
  min(date) AS first_date,
  max(date) AS last_date,
  (max(date) - min(date) + 1)::INT AS span_days,
  count(DISTINCT date) AS observed_days,
  count(DISTINCT date) FILTER (in_conflict) AS conflict_days,
  list_sort(list_distinct(list(CASE WHEN n_readable = 0 THEN category END))) AS unreported
FROM cells
GROUP BY country_region, sub_region_1, sub_region_2
