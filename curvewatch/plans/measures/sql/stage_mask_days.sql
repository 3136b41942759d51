SELECT country, date_start + (step - 1)::INT AS date, step::INT AS day_number
FROM (SELECT *, unnest(generate_series(1, date_end - date_start + 1)) AS step FROM stage_mask_intervals)
