-- NaN is tested through its text form: DuckDB folds isnan() away using Parquet statistics.
-- One valid value per country, indicator and year. Views: indicators, country.
SELECT countrycode, indicatorcode, year, avg(value) AS value, count(*) AS n_rows,
       min(value) <> max(value) AS conflicting
FROM indicators
WHERE year IS NOT NULL AND value IS NOT NULL AND NOT (CAST(value AS VARCHAR) = 'nan')
  AND countrycode IN (SELECT countrycode FROM country WHERE lower(countrycode) <> 'countrycode')
GROUP BY countrycode, indicatorcode, year
