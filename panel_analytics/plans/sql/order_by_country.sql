-- Raw rows of the regression's eight indicators for known countries. Views: indicators, country.
SELECT countrycode, indicatorcode, year, value
FROM indicators
WHERE indicatorcode IN ('NY.GDP.PCAP.KD', 'EN.ATM.CO2E.PC', 'SH.DTH.NCOM.ZS', 'AG.LND.AGRI.ZS',
                        'SH.XPD.PCAP.PP.KD', 'SE.TER.ENRR', 'SI.POV.2DAY', 'SL.UEM.TOTL.NE.ZS')
  AND countrycode IN (SELECT countrycode FROM country WHERE lower(countrycode) <> 'countrycode')
ORDER BY countrycode, indicatorcode, year NULLS LAST
