SELECT measure, count(*) AS n_rows FROM parsed_measures WHERE contains(lower(measure), 'mask') GROUP BY measure
