SELECT
  country_region,
  category,
  row_number() OVER (
    PARTITION BY country_region, category
    ORDER BY avg(abs(change)) DESC, sub_region_1 NULLS FIRST, sub_region_2 NULLS FIRST
  )::INT AS rank,
  sub_region_1,
  sub_region_2,
  avg(abs(change)) AS score
FROM mobility_values
WHERE NOT is_national AND change IS NOT NULL
GROUP BY country_region, category, sub_region_1, sub_region_2
QUALIFY rank <= 3
