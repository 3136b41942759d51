SELECT DISTINCT location FROM rebounding_runs
