-- Country names in observation rows that differ from the country table's short name.
WITH n AS (
    SELECT countrycode, countryname, count(*) AS n_rows FROM indicators
    GROUP BY countrycode, countryname)
SELECT n.countrycode, n.countryname, c.shortname,
       CASE WHEN n.countryname IS NULL OR n.countryname = '' THEN 'empty'
            WHEN lower(n.countryname) = lower(c.shortname) THEN 'case'
            WHEN trim(n.countryname) = trim(c.shortname) THEN 'space'
            WHEN lower(trim(n.countryname)) = lower(trim(c.shortname)) THEN 'case_and_space'
            ELSE 'other' END AS kind,
       n.n_rows
FROM n JOIN country c ON c.countrycode = n.countrycode
WHERE n.countryname IS DISTINCT FROM c.shortname
