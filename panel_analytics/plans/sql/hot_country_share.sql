SELECT countrycode, count(*) AS n_rows, count(*) / (SELECT count(*) FROM indicators) AS share
FROM indicators GROUP BY countrycode
