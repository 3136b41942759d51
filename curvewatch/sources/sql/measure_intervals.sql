SELECT * FROM dated_measures WHERE date_start <= date_end
