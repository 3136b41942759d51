WITH in_force AS (
  SELECT country AS location, date, count(DISTINCT measure) AS n_measures FROM measure_days GROUP BY ALL
), movement AS (
  SELECT
    country_region AS location,
    date,
    avg(COLUMNS(* EXCLUDE (country_region, sub_region_1, sub_region_2, date, level)))
  FROM clean_mobility WHERE level = 'national' GROUP BY country_region, date
)
SELECT location, date, new_cases, total_cases, coalesce(n_measures, 0)::INT AS n_measures, m.* EXCLUDE (location, date)
FROM clean_cases LEFT JOIN in_force USING (location, date) LEFT JOIN movement m USING (location, date)
