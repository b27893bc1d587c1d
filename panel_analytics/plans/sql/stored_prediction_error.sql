-- Error of stored predictions against observed values, per stored indicator and year.
WITH p AS (
    SELECT countrycode, indicatorcode, year, avg(value) AS value
    FROM indicators
    WHERE year IS NOT NULL AND value IS NOT NULL AND CAST(value AS VARCHAR) <> 'nan'
      AND countrycode IN (SELECT countrycode FROM country WHERE lower(countrycode) <> 'countrycode')
    GROUP BY countrycode, indicatorcode, year),
j AS (
    SELECT r.indicator, r.year,
           CASE WHEN CAST(r.prediction AS VARCHAR) <> 'nan' THEN p.value - r.prediction END AS e
    FROM regression_result r
    LEFT JOIN p ON p.countrycode = r.country AND p.indicatorcode = replace(r.indicator, '-', '.')
               AND p.year = r.year)
SELECT indicator, year, count(*) AS n_predictions, count(e) AS n_observed, sqrt(avg(e * e)) AS rmse,
       avg(abs(e)) AS mae, avg(e) AS bias
FROM j GROUP BY indicator, year
