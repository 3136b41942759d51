WITH calendar AS (
  SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM case_reports
)
SELECT date, count(location) AS n_locations FROM calendar LEFT JOIN clean_cases USING (date) GROUP BY date
