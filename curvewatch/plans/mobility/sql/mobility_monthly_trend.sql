SELECT
  row_number() OVER (
    ORDER BY country_region, sub_region_1 NULLS FIRST, sub_region_2 NULLS FIRST, min(date)
  ) AS position,
  country_region,
  sub_region_1,
  sub_region_2,
  year(date)::INT AS year,
  month(date)::INT AS month,
  count(*) AS n_rows,
  avg(COLUMNS(* EXCLUDE (country_region, sub_region_1, sub_region_2, date, level)))
FROM clean_mobility
GROUP BY country_region, sub_region_1, sub_region_2, year, month
