-- found / not_found / invalid for each country or series lookup.
WITH p AS (
    SELECT request_id, string_split(regexp_extract(path, '^[^?]*', 0), '/') AS parts
    FROM lookup_requests),
l AS (
    SELECT request_id, parts[2] AS route, parts[3] AS key FROM p
    WHERE parts[1] = '' AND len(parts) = 3 AND parts[2] IN ('country', 'serie') AND parts[3] <> ''),
known AS (
    SELECT 'country' AS route, countrycode AS key FROM country WHERE lower(countrycode) <> 'countrycode'
    UNION SELECT 'serie', seriescode FROM series WHERE lower(seriescode) <> 'seriescode'
    UNION SELECT 'country', 'ALL' FROM country WHERE lower(countrycode) <> 'countrycode')
SELECT l.request_id, l.route, l.key,
       CASE WHEN l.route = 'country' AND NOT regexp_matches(l.key, '[A-Z]{3}') THEN 'invalid'
            WHEN l.route = 'serie' AND NOT regexp_matches(l.key, '^[A-Z.]+$') THEN 'invalid'
            WHEN l.key IN (SELECT key FROM known k WHERE k.route = l.route) THEN 'found'
            ELSE 'not_found' END AS status
FROM l
