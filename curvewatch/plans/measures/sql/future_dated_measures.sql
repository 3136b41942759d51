SELECT country, measure, date_start, raw_date_end FROM parsed_measures
WHERE date_start > make_timestamp(epoch_us(now()))::DATE
