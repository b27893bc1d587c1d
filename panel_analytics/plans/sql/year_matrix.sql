-- Per training year, the country-by-indicator matrix with the study's yearly gap filling.
WITH codes(code) AS (VALUES ('NY.GDP.PCAP.KD'), ('EN.ATM.CO2E.PC'), ('SH.XPD.PCAP.PP.KD'),
    ('AG.LND.AGRI.ZS'), ('SE.TER.ENRR'), ('SI.POV.2DAY'), ('SL.UEM.TOTL.NE.ZS'), ('SH.DTH.NCOM.ZS')),
obs AS (
    SELECT countrycode, indicatorcode AS code, year, avg(value) AS value
    FROM indicators
    WHERE year IN (1960, 1965, 1966, 1968, 1971, 1972, 1976, 1978, 1980, 1985, 1988, 1990, 1996,
                   2000, 2003, 2004, 2005, 2006, 2007, 2008, 2009, 2010, 2011)
      AND value IS NOT NULL AND CAST(value AS VARCHAR) <> 'nan'
      AND indicatorcode IN (SELECT code FROM codes)
      AND countrycode IN (SELECT countrycode FROM country WHERE lower(countrycode) <> 'countrycode')
    GROUP BY countrycode, indicatorcode, year),
rows_ AS (SELECT DISTINCT year, countrycode FROM obs),
cells AS (
    SELECT r.year, r.countrycode, c.code, o.value
    FROM rows_ r CROSS JOIN codes c
    LEFT JOIN obs o ON o.year = r.year AND o.countrycode = r.countrycode AND o.code = c.code),
ys AS (
    SELECT year, code, count(value) AS n_obs, sum(coalesce(value, 0)) / count(*) AS m
    FROM cells GROUP BY year, code),
f AS (
    SELECT c.year, c.countrycode, c.code,
           CASE WHEN ys.n_obs = 0 THEN NULL WHEN coalesce(c.value, 0) = 0 THEN ys.m ELSE c.value END AS v
    FROM cells c JOIN ys ON ys.year = c.year AND ys.code = c.code)
SELECT year, countrycode,
       max(v) FILTER (WHERE code = 'NY.GDP.PCAP.KD') AS ny_gdp_pcap_kd,
       max(v) FILTER (WHERE code = 'EN.ATM.CO2E.PC') AS en_atm_co2e_pc,
       max(v) FILTER (WHERE code = 'SH.XPD.PCAP.PP.KD') AS sh_xpd_pcap_pp_kd,
       max(v) FILTER (WHERE code = 'AG.LND.AGRI.ZS') AS ag_lnd_agri_zs,
       max(v) FILTER (WHERE code = 'SE.TER.ENRR') AS se_ter_enrr,
       max(v) FILTER (WHERE code = 'SI.POV.2DAY') AS si_pov_2day,
       max(v) FILTER (WHERE code = 'SL.UEM.TOTL.NE.ZS') AS sl_uem_totl_ne_zs,
       max(v) FILTER (WHERE code = 'SH.DTH.NCOM.ZS') AS sh_dth_ncom_zs
FROM f GROUP BY year, countrycode
