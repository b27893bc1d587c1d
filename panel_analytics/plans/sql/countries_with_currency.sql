SELECT countrycode, shortname, longname, currencyunit, region, incomegroup, latestpopulationcensus,
       latesthouseholdsurvey, latestagriculturalcensus, latestindustrialdata, latesttradedata
FROM country WHERE lower(countrycode) <> 'countrycode' AND currencyunit IS NOT NULL
