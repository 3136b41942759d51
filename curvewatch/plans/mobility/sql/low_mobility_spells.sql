WITH low AS (
  SELECT
    *,
    date - (dense_rank() OVER (PARTITION BY country_region, sub_region_1, sub_region_2 ORDER BY date))::INT AS island
  FROM clean_mobility WHERE retail_and_recreation <= -40
)
SELECT
  country_region, sub_region_1, sub_region_2,
  min(date) AS start_date,
  max(date) AS end_date,
  count(DISTINCT date)::INT AS n_days,
  min(retail_and_recreation) AS lowest
FROM low
GROUP BY country_region, sub_region_1, sub_region_2, island
HAVING n_days >= 14
