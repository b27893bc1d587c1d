-- NaN is tested through its text form: DuckDB folds isnan() away using Parquet statistics.
WITH ck AS (SELECT DISTINCT countrycode AS k FROM country WHERE lower(countrycode) <> 'countrycode')
SELECT i.indicatorcode, count(*) AS n_rows, count(*) FILTER (WHERE i.value IS NULL) AS n_null,
       count(*) FILTER (WHERE (CAST(i.value AS VARCHAR) = 'nan')) AS n_nan, count(*) FILTER (WHERE i.value = 0) AS n_zero,
       count(*) FILTER (WHERE i.year IS NULL) AS n_null_year,
       count(*) FILTER (WHERE ck.k IS NULL) AS n_unknown_country
FROM indicators i LEFT JOIN ck ON ck.k = i.countrycode
GROUP BY i.indicatorcode
