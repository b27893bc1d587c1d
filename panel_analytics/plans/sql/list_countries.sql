SELECT * FROM country WHERE lower(countrycode) <> 'countrycode'
