-- NaN is tested through its text form: DuckDB folds isnan() away using Parquet statistics.
SELECT country, indicator, year, count(*) AS n_rows,
       count(DISTINCT prediction) FILTER (WHERE NOT (CAST(prediction AS VARCHAR) = 'nan')) AS n_values,
       min(prediction) FILTER (WHERE NOT (CAST(prediction AS VARCHAR) = 'nan')) AS min_prediction,
       max(prediction) FILTER (WHERE NOT (CAST(prediction AS VARCHAR) = 'nan')) AS max_prediction
FROM regression_result
GROUP BY country, indicator, year
HAVING count(*) > 1
