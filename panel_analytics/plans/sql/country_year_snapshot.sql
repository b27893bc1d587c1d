SELECT countryname, indicatorname, indicatorcode, value, year
FROM indicators WHERE countrycode = 'WOA' AND year = 2010
