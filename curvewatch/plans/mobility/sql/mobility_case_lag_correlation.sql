WITH daily AS (
  SELECT country_region, date, avg(retail_and_recreation) AS mobility, unnest([0, 7, 14, 21, 28]) AS lag_days
  FROM clean_mobility
  WHERE level = 'national' AND retail_and_recreation IS NOT NULL
  GROUP BY country_region, date
)
SELECT
  country_region,
  lag_days,
  count(*) AS n_pairs,
  CASE WHEN count(*) >= 3 AND count(DISTINCT mobility) > 1 AND count(DISTINCT new_cases) > 1
       THEN corr(mobility, new_cases) END AS correlation
FROM daily d JOIN clean_cases c ON c.location = d.country_region AND c.date = d.date + lag_days
WHERE new_cases IS NOT NULL
GROUP BY country_region, lag_days
