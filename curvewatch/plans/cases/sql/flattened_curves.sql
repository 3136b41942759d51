SELECT location, max(length) AS longest_streak FROM quiet_runs WHERE length >= 15 GROUP BY location
