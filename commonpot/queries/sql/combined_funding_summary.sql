SELECT * FROM combined
