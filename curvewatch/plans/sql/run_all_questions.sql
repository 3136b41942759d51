SELECT 'q01_locations_in_continent' AS question, count(*) AS n_rows FROM locations_in_continent
UNION ALL SELECT 'q02_locations_above_on_date', count(*) FROM locations_above_on_date
UNION ALL SELECT 'q03_locations_below_in_period', count(*) FROM locations_below_in_period
UNION ALL SELECT 'q04_locations_without_tests', count(*) FROM locations_without_tests
UNION ALL SELECT 'q05_monthly_cases_global', count(*) FROM monthly_cases_global
UNION ALL SELECT 'q06_monthly_cases_by_continent', count(*) FROM monthly_cases_by_continent
UNION ALL SELECT 'q07_countries_with_measure', count(*) FROM countries_with_measure
UNION ALL SELECT 'q08_peak_measure_periods', count(*) FROM peak_measure_periods
UNION ALL SELECT 'q09_daily_cases_in_peak', count(*) FROM daily_cases_in_peak
UNION ALL SELECT 'q10_flattened_curve', count(*) FROM flattened_curves
UNION ALL SELECT 'q11_second_wave', count(*) FROM second_waves
UNION ALL SELECT 'q12_top_mobility_change', count(*) FROM top_mobility_change
UNION ALL SELECT 'q13_mobility_after_threshold', count(*) FROM mobility_after_threshold
