-- Series without gaps, missing years interpolated. Views: indicators, country.
WITH panel AS (
    SELECT countrycode, indicatorcode, year, avg(value) AS value FROM indicators
    WHERE year IS NOT NULL AND value IS NOT NULL AND CAST(value AS VARCHAR) <> 'nan'
      AND countrycode IN (SELECT countrycode FROM country WHERE countrycode <> 'CountryCode')
    GROUP BY ALL),
spans AS (SELECT countrycode, indicatorcode, unnest(range(min(year), max(year) + 1))::INT AS year FROM panel GROUP BY 1, 2)
SELECT s.countrycode, s.indicatorcode, s.year,
       CASE WHEN p.value IS NOT NULL THEN p.value
            ELSE b.value + (a.value - b.value) * (s.year - b.year) / (a.year - b.year) END AS value,
       p.value IS NULL AS estimated
FROM spans s
LEFT JOIN panel p USING (countrycode, indicatorcode, year)
ASOF JOIN panel b ON s.countrycode = b.countrycode AND s.indicatorcode = b.indicatorcode AND s.year >= b.year
ASOF JOIN panel a ON s.countrycode = a.countrycode AND s.indicatorcode = a.indicatorcode AND s.year <= a.year
