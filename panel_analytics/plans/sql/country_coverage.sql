-- NaN is tested through its text form: DuckDB folds isnan() away using Parquet statistics.
WITH p AS (
    SELECT countrycode, indicatorcode, year FROM indicators
    WHERE year IS NOT NULL AND value IS NOT NULL AND NOT (CAST(value AS VARCHAR) = 'nan')
      AND countrycode IN (SELECT countrycode FROM country WHERE lower(countrycode) <> 'countrycode')
    GROUP BY countrycode, indicatorcode, year)
SELECT countrycode, count(DISTINCT indicatorcode) AS n_series, count(*) AS n_obs,
       min(year) AS first_year, max(year) AS last_year
FROM p GROUP BY countrycode
