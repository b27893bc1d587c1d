SELECT * FROM country WHERE countrycode = 'WOA'
