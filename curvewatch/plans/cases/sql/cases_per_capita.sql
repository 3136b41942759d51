WITH weeks AS (
  SELECT
    location, date_trunc('week', date)::DATE AS week_start,
    count(new_cases)::INT AS n_known,
    sum(new_cases)::BIGINT AS new_cases
  FROM clean_cases
  GROUP BY ALL
), populations AS (
  SELECT location, arg_max(population, (year, estimate_id)) AS population
  FROM population_estimates
  WHERE population > 0 AND year <= 2020
  GROUP BY ALL
), rates AS (
  SELECT *, 100000::DOUBLE * new_cases / population AS cases_per_100k FROM weeks LEFT JOIN populations USING (location)
)
SELECT
  *,
  CASE WHEN n_known = 7 AND cases_per_100k IS NOT NULL
       THEN rank() OVER (PARTITION BY week_start, n_known ORDER BY cases_per_100k DESC NULLS LAST)::INT END AS rank
FROM rates
