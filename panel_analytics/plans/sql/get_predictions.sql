SELECT * FROM regression_result WHERE year = 2008
