SELECT
  date_trunc('month', first_date)::DATE AS first_month,
  count(*) AS n_locations,
  (sum(span_days) - sum(observed_days))::BIGINT AS absent_days
FROM date_coverage
GROUP BY ALL
