-- Closest followers of each study target. Views: indicators, country.
WITH panel AS (
    SELECT countrycode, indicatorcode, year, avg(value) AS value FROM indicators
    WHERE year IS NOT NULL AND value IS NOT NULL AND CAST(value AS VARCHAR) <> 'nan'
      AND countrycode IN (SELECT countrycode FROM country WHERE countrycode <> 'CountryCode' AND region IS NOT NULL)
    GROUP BY ALL),
targets AS (SELECT * FROM panel WHERE indicatorcode IN ('EN.ATM.CO2E.PC', 'SP.DYN.LE00.IN', 'SE.ADT.LITR.ZS')),
by_country AS (
    SELECT t.indicatorcode AS targetcode, p.indicatorcode, countrycode,
           CASE WHEN min(p.value) < max(p.value) AND min(t.value) < max(t.value) THEN corr(p.value, t.value) END AS r
    FROM panel p JOIN targets t USING (countrycode, year) WHERE p.indicatorcode <> t.indicatorcode
    GROUP BY 1, 2, 3 HAVING count(*) >= 5),
scores AS (
    SELECT targetcode, indicatorcode, count(r) AS n_countries, avg(r * r) AS score, avg(r) AS mean_r
    FROM by_country WHERE r IS NOT NULL GROUP BY 1, 2)
SELECT targetcode, row_number() OVER (PARTITION BY targetcode ORDER BY round(score, 9) DESC, indicatorcode)::INT AS rank,
       indicatorcode, n_countries, score, mean_r
FROM scores JOIN (SELECT indicatorcode AS targetcode, count(DISTINCT countrycode) AS n FROM targets GROUP BY 1) USING (targetcode)
WHERE 2 * n_countries >= n QUALIFY rank <= 6
