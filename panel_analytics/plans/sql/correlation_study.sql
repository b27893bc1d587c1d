-- NaN is tested through its text form: DuckDB folds isnan() away using Parquet statistics.
-- Correlation study, stated by brute force: an explicit zero-filled grid of
-- (case, country, year, code) and a self-join of target and predictor cells.
-- Views: indicators, country.
WITH members(case_name, targetcode, indicatorcode, pos) AS (VALUES
    ('case1', 'EN.ATM.CO2E.PC', 'EN.ATM.CO2E.PC', 0), ('case1', 'EN.ATM.CO2E.PC', 'NY.GDP.PCAP.KD', 1),
    ('case1', 'EN.ATM.CO2E.PC', 'SH.DTH.NCOM.ZS', 2), ('case1', 'EN.ATM.CO2E.PC', 'AG.LND.AGRI.ZS', 3),
    ('case1', 'EN.ATM.CO2E.PC', 'SH.XPD.PCAP.PP.KD', 4), ('case1', 'EN.ATM.CO2E.PC', 'SE.TER.ENRR', 5),
    ('case1', 'EN.ATM.CO2E.PC', 'SI.POV.2DAY', 6),
    ('case2', 'SP.DYN.LE00.IN', 'SP.DYN.LE00.IN', 0), ('case2', 'SP.DYN.LE00.IN', 'SL.GDP.PCAP.EM.KD', 1),
    ('case2', 'SP.DYN.LE00.IN', 'SN.ITK.DEFC.ZS', 2), ('case2', 'SP.DYN.LE00.IN', 'VC.IHR.PSRC.P5', 3),
    ('case2', 'SP.DYN.LE00.IN', 'SH.DYN.NMRT', 4), ('case2', 'SP.DYN.LE00.IN', 'SH.DTH.IMRT', 5),
    ('case2', 'SP.DYN.LE00.IN', 'SH.DYN.MORT', 6),
    ('case3', 'SE.ADT.LITR.ZS', 'SE.ADT.LITR.ZS', 0), ('case3', 'SE.ADT.LITR.ZS', 'SI.POV.NAHC', 1),
    ('case3', 'SE.ADT.LITR.ZS', 'SE.PRM.CMPT.ZS', 2), ('case3', 'SE.ADT.LITR.ZS', 'SL.TLF.0714', 3),
    ('case3', 'SE.ADT.LITR.ZS', 'SL.GDP.PCAP.EM.KD', 4), ('case3', 'SE.ADT.LITR.ZS', 'NY.GDP.PCAP.PP.CD', 5),
    ('case3', 'SE.ADT.LITR.ZS', 'SP.DYN.LE00.IN', 6)),
keys AS (
    SELECT countrycode FROM country
    WHERE lower(countrycode) <> 'countrycode' AND region = 'Europe & Central Asia'),
obs AS (
    SELECT countrycode, indicatorcode, year, avg(value) AS value
    FROM indicators
    WHERE year IS NOT NULL AND value IS NOT NULL AND NOT (CAST(value AS VARCHAR) = 'nan')
      AND countrycode IN (SELECT countrycode FROM keys)
    GROUP BY countrycode, indicatorcode, year),
co AS (
    SELECT m.case_name, m.targetcode, o.countrycode, o.year, m.pos, o.value
    FROM obs o JOIN members m ON m.indicatorcode = o.indicatorcode),
yrs AS (SELECT DISTINCT case_name, targetcode, countrycode, year FROM co),
seen AS (SELECT DISTINCT case_name, targetcode, countrycode, pos FROM co),
grid AS (
    SELECT y.case_name, y.targetcode, y.countrycode, y.year, s.pos, coalesce(c.value, 0.0) AS value
    FROM yrs y
    JOIN seen s ON s.case_name = y.case_name AND s.countrycode = y.countrycode
    LEFT JOIN co c ON c.case_name = y.case_name AND c.countrycode = y.countrycode
                  AND c.year = y.year AND c.pos = s.pos),
pairs AS (
    SELECT p.case_name, p.targetcode, p.countrycode, p.pos, p.value AS x, t.value AS y
    FROM grid p
    JOIN grid t ON t.case_name = p.case_name AND t.countrycode = p.countrycode
               AND t.year = p.year AND t.pos = 0
    WHERE p.pos > 0),
st AS (
    SELECT case_name, targetcode, countrycode, pos, count(*) AS n,
           covar_pop(x, y) AS c, var_pop(x) AS vx, var_pop(y) AS vy
    FROM pairs GROUP BY case_name, targetcode, countrycode, pos),
r AS (
    SELECT *, CASE WHEN n >= 2 AND vx > 0 AND vy > 0
                   THEN greatest(-1.0, least(1.0, c / sqrt(vx * vy))) END AS r
    FROM st)
SELECT r.countrycode AS country, replace(m.indicatorcode, '.', '-') AS indicatorcode,
       r.targetcode, round(r.r, 4) AS correlationvalue
FROM r JOIN members m ON m.case_name = r.case_name AND m.pos = r.pos
WHERE r.r IS NULL OR r.r <= 1 - 1e-12
