SELECT r.country, c.shortname, replace(r.indicator, '-', '.') AS indicator, s.indicatorname,
       r.year, r.prediction
FROM regression_result r
LEFT JOIN country c ON c.countrycode = r.country
LEFT JOIN series s ON s.seriescode = replace(r.indicator, '-', '.')
