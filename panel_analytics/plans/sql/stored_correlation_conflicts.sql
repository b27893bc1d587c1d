-- NaN is tested through its text form: DuckDB folds isnan() away using Parquet statistics.
SELECT country, indicatorcode, targetcode, count(*) AS n_rows,
       count(DISTINCT correlationvalue) FILTER (WHERE NOT (CAST(correlationvalue AS VARCHAR) = 'nan')) AS n_values,
       min(correlationvalue) FILTER (WHERE NOT (CAST(correlationvalue AS VARCHAR) = 'nan')) AS min_value,
       max(correlationvalue) FILTER (WHERE NOT (CAST(correlationvalue AS VARCHAR) = 'nan')) AS max_value,
       count(*) FILTER (WHERE (CAST(correlationvalue AS VARCHAR) = 'nan')) AS n_nan
FROM correlation_result
GROUP BY country, indicatorcode, targetcode
HAVING count(*) > 1
