SELECT 'country' AS kind, countrycode AS code, count(*) AS n_rows FROM indicators
WHERE countrycode IS NULL
   OR countrycode NOT IN (SELECT countrycode FROM country WHERE countrycode <> 'CountryCode')
GROUP BY countrycode
UNION ALL
SELECT 'series', indicatorcode, count(*) FROM indicators
WHERE indicatorcode NOT IN (SELECT seriescode FROM series WHERE seriescode <> 'SeriesCode')
GROUP BY indicatorcode
