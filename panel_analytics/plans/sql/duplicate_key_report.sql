-- NaN is tested through its text form: DuckDB folds isnan() away using Parquet statistics.
WITH w AS (
    SELECT countryname, countrycode, indicatorname, indicatorcode, year, value, count(*) AS copies
    FROM indicators GROUP BY ALL)
SELECT countrycode, indicatorcode, year, sum(copies) AS n_rows, sum(copies) - count(*) AS n_exact,
       count(DISTINCT value) FILTER (WHERE value IS NOT NULL AND NOT (CAST(value AS VARCHAR) = 'nan')) AS n_values,
       min(value) FILTER (WHERE NOT (CAST(value AS VARCHAR) = 'nan')) AS min_value,
       max(value) FILTER (WHERE NOT (CAST(value AS VARCHAR) = 'nan')) AS max_value
FROM w GROUP BY countrycode, indicatorcode, year
HAVING sum(copies) > 1
