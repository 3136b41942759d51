WITH RECURSIVE firsts AS (
  SELECT country, measure, min(date_start) AS introduced
  FROM load_response_measures WHERE status IN ('open', 'closed')
  GROUP BY ALL
), followers AS (
  SELECT country, []::VARCHAR[] AS measures, NULL::DATE AS first_day, NULL::DATE AS final_day,
         count(*) OVER () AS n_countries, n_countries AS n_before, n_countries AS n_all
  FROM firsts GROUP BY country
  UNION ALL
  SELECT s.country, list_append(s.measures, f.measure), coalesce(s.first_day, f.introduced), f.introduced,
         count(*) OVER (PARTITION BY s.measures, f.measure) AS n_longer, s.n_countries, s.n_all
  FROM followers s JOIN firsts f ON f.country = s.country
  WHERE s.final_day IS NULL OR f.introduced > s.final_day
  QUALIFY n_longer >= 5 AND 100 * n_longer >= 5 * s.n_all
)
SELECT measures, n_countries, n_countries / n_before AS confidence, avg(final_day - first_day) AS mean_days
FROM followers WHERE len(measures) > 1
GROUP BY ALL
