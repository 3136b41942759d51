SELECT
  date_trunc('hour', issued_at) AS hour_start,
  count(*) FILTER (issued_at::DATE - date <= 7) AS n_timely,
  count(*) FILTER (issued_at::DATE - date > 7) AS n_late
FROM clean_revisions
GROUP BY hour_start
