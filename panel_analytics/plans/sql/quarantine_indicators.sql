-- NaN is tested through its text form: DuckDB folds isnan() away using Parquet statistics.
-- Raw rows failing a check, with the first failing reason. Views: indicators, country, series.
WITH ck AS (SELECT DISTINCT countrycode AS k FROM country WHERE lower(countrycode) <> 'countrycode'),
sk AS (SELECT DISTINCT seriescode AS k FROM series WHERE lower(seriescode) <> 'seriescode'),
r AS (
    SELECT i.countryname, i.countrycode, i.indicatorname, i.indicatorcode, i.year, i.value,
           CASE WHEN ck.k IS NULL THEN 'unknown_country'
                WHEN sk.k IS NULL THEN 'unknown_series'
                WHEN i.year IS NULL THEN 'null_year'
                WHEN i.value IS NULL OR (CAST(i.value AS VARCHAR) = 'nan') THEN 'missing_value' END AS reason
    FROM indicators i
    LEFT JOIN ck ON ck.k = i.countrycode
    LEFT JOIN sk ON sk.k = i.indicatorcode)
SELECT * FROM r WHERE reason IS NOT NULL
