-- NaN is tested through its text form: DuckDB folds isnan() away using Parquet statistics.
WITH p AS (
    SELECT countrycode, indicatorcode, year, avg(value) AS value FROM indicators
    WHERE year IS NOT NULL AND value IS NOT NULL AND NOT (CAST(value AS VARCHAR) = 'nan')
      AND countrycode IN (SELECT countrycode FROM country WHERE lower(countrycode) <> 'countrycode')
    GROUP BY countrycode, indicatorcode, year)
SELECT countrycode, indicatorcode, count(*) AS n_years, regr_slope(value, year) AS slope,
       regr_intercept(value, year) AS intercept
FROM p GROUP BY countrycode, indicatorcode HAVING count(*) >= 3
