-- NaN is tested through its text form: DuckDB folds isnan() away using Parquet statistics.
WITH p AS (
    SELECT countrycode, indicatorcode, year, avg(value) AS value FROM indicators
    WHERE year IS NOT NULL AND value IS NOT NULL AND NOT (CAST(value AS VARCHAR) = 'nan')
      AND countrycode IN (SELECT countrycode FROM country WHERE lower(countrycode) <> 'countrycode')
    GROUP BY countrycode, indicatorcode, year)
SELECT a.countrycode, a.indicatorcode, a.year, count(*) AS n5, avg(b.value) AS mean5
FROM p a JOIN p b ON b.countrycode = a.countrycode AND b.indicatorcode = a.indicatorcode
                 AND b.year BETWEEN a.year - 4 AND a.year
GROUP BY a.countrycode, a.indicatorcode, a.year
