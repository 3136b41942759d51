SELECT date, count(DISTINCT country) AS n_countries FROM stage_mask_days
GROUP BY date
QUALIFY rank() OVER (ORDER BY n_countries DESC) = 1
