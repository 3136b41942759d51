SELECT measure, count(DISTINCT country) AS n_countries FROM parsed_measures
WHERE make_timestamp(epoch_us(now()))::DATE BETWEEN date_start AND if(is_open, DATE '9999-12-31', date_end)
GROUP BY measure
