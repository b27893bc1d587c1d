-- Five years ahead by the better of two methods. Views: indicators, country.
WITH panel AS (
    SELECT countrycode, indicatorcode, year, avg(value) AS value FROM indicators
    WHERE year IS NOT NULL AND value IS NOT NULL AND CAST(value AS VARCHAR) <> 'nan'
      AND countrycode IN (SELECT countrycode FROM country WHERE countrycode <> 'CountryCode')
    GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY countrycode, indicatorcode ORDER BY year DESC) AS back FROM panel),
fits AS (
    SELECT countrycode, indicatorcode, max(year) AS last_year, arg_max(value, year) AS last,
           regr_slope(value, year - 1990) AS b, regr_intercept(value, year - 1990) AS a,
           arg_max(value, year) FILTER (back > 3) AS last3,
           regr_slope(value, year - 1990) FILTER (back > 3) AS b3, regr_intercept(value, year - 1990) FILTER (back > 3) AS a3
    FROM ranked GROUP BY 1, 2 HAVING count(*) >= 6),
errors AS (
    SELECT countrycode, indicatorcode, avg(abs(value - last3)) AS e_last, avg(abs(value - a3 - b3 * (year - 1990))) AS e_trend
    FROM ranked JOIN fits USING (countrycode, indicatorcode) WHERE back <= 3 GROUP BY 1, 2)
SELECT countrycode, indicatorcode, (last_year + k)::INT AS year,
       CASE WHEN e_trend < 0.999999 * e_last THEN 'trend' ELSE 'last' END AS method,
       CASE WHEN e_trend < 0.999999 * e_last THEN e_trend ELSE e_last END AS test_error,
       CASE WHEN e_trend < 0.999999 * e_last THEN a + b * (last_year + k - 1990) ELSE last END AS forecast
FROM fits JOIN errors USING (countrycode, indicatorcode), range(1, 6) AS ahead(k)
