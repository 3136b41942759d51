WITH notices AS (
  SELECT notice_id, list_min(datevar) AS first_day,
         translate(response_measure, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS wanted
  FROM measure_notices
), starts AS (
  SELECT date_start, translate(measure, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS code
  FROM parsed_measures
), pairs AS (
  SELECT notice_id, contains(code, wanted) AS by_name, first_day - date_start BETWEEN 0 AND 6 AS by_date
  FROM notices LEFT JOIN starts ON contains(code, wanted) OR first_day - date_start BETWEEN 0 AND 6
)
SELECT
  notice_id,
  count(*) FILTER (by_name OR by_date) AS n_related,
  count(*) FILTER (by_name) AS n_by_name,
  count(*) FILTER (by_date) AS n_by_date,
  count(*) FILTER (by_name AND by_date) AS n_both
FROM pairs
GROUP BY notice_id
