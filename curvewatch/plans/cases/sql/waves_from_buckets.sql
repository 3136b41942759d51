SELECT
  location,
  max(length) AS longest_streak,
  location IN (SELECT location FROM flattened_curves) AS flattened,
  location IN (SELECT location FROM second_waves) AS second_wave
FROM quiet_runs WHERE length >= 14
GROUP BY location
