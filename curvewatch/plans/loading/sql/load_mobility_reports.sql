SELECT * FROM clean_mobility
