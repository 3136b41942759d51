SELECT location, run_start, run_end, length FROM quiet_runs WHERE length >= 14
