SELECT
  country_region,
  category,
  count(*) AS n_rows,
  count(change) AS n_readable,
  avg(abs(coalesce(change, 0))) AS score_all,
  avg(abs(coalesce(change, 0))) FILTER (raw_text IS NOT NULL) AS score_default,
  avg(abs(change)) AS score_readable
FROM mobility_values
WHERE is_national
GROUP BY ALL
