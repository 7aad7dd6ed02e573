SELECT * FROM clean_of_raw_quotes
