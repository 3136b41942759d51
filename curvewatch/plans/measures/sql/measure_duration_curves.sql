WITH intervals AS (
  SELECT DISTINCT
    country, measure, date_start, date_end,
    coalesce(date_end <= DATE '2020-08-01', false) AS lifted,
    (if(lifted, date_end, DATE '2020-08-01') - date_start + 1)::INT AS duration_days
  FROM load_response_measures
  WHERE status IN ('open', 'closed') AND date_start <= DATE '2020-08-01'
), steps AS (
  SELECT
    measure, duration_days,
    (SELECT count(*) FROM intervals o WHERE o.measure = i.measure AND o.duration_days >= i.duration_days) AS n_at_risk,
    count(*) FILTER (lifted) AS n_lifted,
    count(*) FILTER (NOT lifted) AS n_running
  FROM intervals i
  GROUP BY measure, duration_days
)
SELECT s.*, product(1 - e.n_lifted / e.n_at_risk) AS share_in_force
FROM steps s JOIN steps e ON e.measure = s.measure AND e.duration_days <= s.duration_days
GROUP BY ALL
