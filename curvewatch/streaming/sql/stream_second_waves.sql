SELECT location, run_start, run_end, length, next_week_cases FROM rebounding_runs
