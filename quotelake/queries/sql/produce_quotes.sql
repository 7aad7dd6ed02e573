SELECT * FROM produced
