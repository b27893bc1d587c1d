WITH d AS (
    SELECT indicatorcode AS dashed FROM correlation_result
    UNION SELECT indicator FROM regression_result)
SELECT dashed, replace(dashed, '-', '.') AS dotted,
       replace(dashed, '-', '.') IN (SELECT seriescode FROM series) AS in_series
FROM d WHERE dashed IS NOT NULL
