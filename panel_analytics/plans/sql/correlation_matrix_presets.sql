-- NaN is tested through its text form: DuckDB folds isnan() away using Parquet statistics.
-- Per country, r of every pair of the twenty study indicators over shared years (3+).
WITH p AS (
    SELECT countrycode, indicatorcode, year, avg(value) AS value
    FROM indicators
    WHERE year IS NOT NULL AND value IS NOT NULL AND NOT (CAST(value AS VARCHAR) = 'nan')
      AND indicatorcode IN ('EN.ATM.CO2E.PC', 'NY.GDP.PCAP.KD', 'SH.DTH.NCOM.ZS', 'AG.LND.AGRI.ZS',
          'SH.XPD.PCAP.PP.KD', 'SE.TER.ENRR', 'SI.POV.2DAY', 'SP.DYN.LE00.IN', 'SL.GDP.PCAP.EM.KD',
          'SN.ITK.DEFC.ZS', 'VC.IHR.PSRC.P5', 'SH.DYN.NMRT', 'SH.DTH.IMRT', 'SH.DYN.MORT',
          'SE.ADT.LITR.ZS', 'SI.POV.NAHC', 'SE.PRM.CMPT.ZS', 'SL.TLF.0714', 'NY.GDP.PCAP.PP.CD',
          'SL.UEM.TOTL.NE.ZS')
      AND countrycode IN (SELECT countrycode FROM country WHERE lower(countrycode) <> 'countrycode')
    GROUP BY countrycode, indicatorcode, year),
s AS (
    SELECT a.countrycode, a.indicatorcode AS code_a, b.indicatorcode AS code_b, count(*) AS n_years,
           covar_pop(a.value, b.value) AS c, var_pop(a.value) AS vx, var_pop(b.value) AS vy
    FROM p a JOIN p b ON a.countrycode = b.countrycode AND a.year = b.year
    WHERE a.indicatorcode < b.indicatorcode
    GROUP BY a.countrycode, a.indicatorcode, b.indicatorcode)
SELECT countrycode, code_a, code_b, n_years,
       CASE WHEN vx > 0 AND vy > 0 THEN greatest(-1.0, least(1.0, c / sqrt(vx * vy))) END AS r
FROM s WHERE n_years >= 3
