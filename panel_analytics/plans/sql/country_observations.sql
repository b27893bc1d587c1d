SELECT * FROM indicators WHERE countrycode = 'WOA'
