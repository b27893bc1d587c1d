-- NaN is tested through its text form: DuckDB folds isnan() away using Parquet statistics.
-- Per year, r across countries (aggregates excluded) of EN.ATM.CO2E.PC with each predictor.
WITH p AS (
    SELECT countrycode, indicatorcode, year, avg(value) AS value
    FROM indicators
    WHERE year IS NOT NULL AND value IS NOT NULL AND NOT (CAST(value AS VARCHAR) = 'nan')
      AND countrycode IN (SELECT countrycode FROM country
                          WHERE lower(countrycode) <> 'countrycode' AND region IS NOT NULL)
    GROUP BY countrycode, indicatorcode, year),
t AS (SELECT countrycode, year, value AS y FROM p WHERE indicatorcode = 'EN.ATM.CO2E.PC'),
s AS (
    SELECT p.year, p.indicatorcode, count(*) AS n, covar_pop(p.value, t.y) AS c,
           var_pop(p.value) AS vx, var_pop(t.y) AS vy
    FROM p JOIN t ON t.countrycode = p.countrycode AND t.year = p.year
    WHERE p.indicatorcode IN ('NY.GDP.PCAP.KD', 'SH.DTH.NCOM.ZS', 'AG.LND.AGRI.ZS',
                              'SH.XPD.PCAP.PP.KD', 'SE.TER.ENRR', 'SI.POV.2DAY')
    GROUP BY p.year, p.indicatorcode)
SELECT year, indicatorcode, n AS n_countries,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN greatest(-1.0, least(1.0, c / sqrt(vx * vy))) END AS r
FROM s
