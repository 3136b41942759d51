SELECT
  category,
  row_number() OVER (PARTITION BY category ORDER BY score_all DESC, country_region)::INT AS rank,
  country_region,
  score_all AS score
FROM mobility_scores
QUALIFY rank <= 3
