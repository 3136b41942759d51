SELECT date, count(*) AS n_active FROM stage_mask_days GROUP BY date QUALIFY rank() OVER (ORDER BY n_active DESC) = 1
