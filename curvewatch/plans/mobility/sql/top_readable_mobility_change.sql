SELECT
  category,
  row_number() OVER (PARTITION BY category ORDER BY score_readable DESC, country_region)::INT AS rank,
  country_region,
  score_readable AS score
FROM mobility_scores
WHERE n_readable > 0
QUALIFY rank <= 3
