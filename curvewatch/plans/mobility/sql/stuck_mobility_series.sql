WITH readings AS (
  SELECT
    country_region, sub_region_1, sub_region_2, category, date,
    CASE WHEN count(DISTINCT change) = 1 THEN any_value(change) END AS stuck_at
  FROM mobility_values
  WHERE change IS NOT NULL
  GROUP BY ALL
), numbered AS (
  SELECT
    *,
    row_number() OVER (PARTITION BY country_region, sub_region_1, sub_region_2, category ORDER BY date)
      - row_number() OVER (PARTITION BY country_region, sub_region_1, sub_region_2, category, stuck_at ORDER BY date)
      AS stretch
  FROM readings
)
SELECT
  country_region, sub_region_1, sub_region_2, category, stuck_at,
  min(date) AS first_date,
  max(date) AS last_date,
  count(*) AS n_readings
FROM numbered
WHERE stuck_at IS NOT NULL
GROUP BY country_region, sub_region_1, sub_region_2, category, stuck_at, stretch
HAVING n_readings >= 14 AND last_date - first_date >= 27
