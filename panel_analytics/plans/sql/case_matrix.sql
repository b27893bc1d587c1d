-- NaN is tested through its text form: DuckDB folds isnan() away using Parquet statistics.
-- The first case's matrix per eligible country: observed value, 0 in a gap of a code the
-- country observes, NULL for a code it never observes.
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
elig AS (SELECT case_name, countrycode FROM seen WHERE pos = 0),
cells AS (
    SELECT y.countrycode, y.year, m.pos,
           CASE WHEN s.pos IS NULL THEN NULL ELSE coalesce(c.value, 0.0) END AS v
    FROM yrs y
    JOIN elig e ON e.case_name = y.case_name AND e.countrycode = y.countrycode
    JOIN members m ON m.case_name = y.case_name
    LEFT JOIN seen s ON s.case_name = y.case_name AND s.countrycode = y.countrycode AND s.pos = m.pos
    LEFT JOIN co c ON c.case_name = y.case_name AND c.countrycode = y.countrycode
                  AND c.year = y.year AND c.pos = m.pos
    WHERE y.case_name = 'case1')
SELECT countrycode, year,
       max(v) FILTER (WHERE pos = 0) AS en_atm_co2e_pc, max(v) FILTER (WHERE pos = 1) AS ny_gdp_pcap_kd,
       max(v) FILTER (WHERE pos = 2) AS sh_dth_ncom_zs, max(v) FILTER (WHERE pos = 3) AS ag_lnd_agri_zs,
       max(v) FILTER (WHERE pos = 4) AS sh_xpd_pcap_pp_kd, max(v) FILTER (WHERE pos = 5) AS se_ter_enrr,
       max(v) FILTER (WHERE pos = 6) AS si_pov_2day
FROM cells GROUP BY countrycode, year
