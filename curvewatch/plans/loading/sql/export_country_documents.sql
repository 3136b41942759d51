WITH case_lists AS (
  SELECT location AS country, list(struct_pack(date, continent, new_cases, total_cases, total_tests)) AS cases
  FROM load_case_reports
  GROUP BY ALL
), measure_lists AS (
  SELECT
    country,
    list(
      struct_pack(measure, date_start, date_end, status)
      ORDER BY measure, date_start NULLS FIRST, date_end NULLS FIRST, status
    ) AS measures
  FROM load_response_measures
  GROUP BY ALL
), mobility_lists AS (
  SELECT
    country_region AS country,
    list(
      struct_pack(date, retail_and_recreation, grocery_and_pharmacy, parks, transit_stations, workplaces, residential)
      ORDER BY date, retail_and_recreation NULLS FIRST, grocery_and_pharmacy NULLS FIRST, parks NULLS FIRST,
        transit_stations NULLS FIRST, workplaces NULLS FIRST, residential NULLS FIRST
    ) AS mobility
  FROM load_mobility_reports
  WHERE level = 'national'
  GROUP BY ALL
)
SELECT
  country,
  list_sort(coalesce(cases, [])) AS cases,
  coalesce(measures, []) AS measures,
  coalesce(mobility, []) AS mobility
FROM case_lists FULL JOIN measure_lists USING (country) FULL JOIN mobility_lists USING (country)
