-- NaN is tested through its text form: DuckDB folds isnan() away using Parquet statistics.
WITH p AS (
    SELECT countrycode, indicatorcode, year, avg(value) AS value FROM indicators
    WHERE year IS NOT NULL AND value IS NOT NULL AND NOT (CAST(value AS VARCHAR) = 'nan')
      AND countrycode IN (SELECT countrycode FROM country
                          WHERE lower(countrycode) <> 'countrycode' AND region IS NOT NULL)
    GROUP BY countrycode, indicatorcode, year)
SELECT indicatorcode, year, count(*) AS n_countries, avg(value) AS mean_value,
       stddev_samp(value) AS stddev_value, min(value) AS min_value, max(value) AS max_value
FROM p GROUP BY indicatorcode, year
