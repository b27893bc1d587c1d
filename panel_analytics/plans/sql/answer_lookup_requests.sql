-- Status and row count each service would have answered, per logged request.
WITH p AS (
    SELECT request_id, path, string_split(regexp_extract(path, '^[^?]*', 0), '/') AS parts
    FROM lookup_requests),
l AS (
    SELECT request_id, coalesce(parts[2], '') AS route, parts[3] AS key, parts[4] AS arg,
           regexp_extract(path, '^[^?]*', 0) = '/' AS is_root,
           parts[1] = '' AND (
               (len(parts) = 3 AND parts[2] IN ('country', 'indicator', 'serie') AND parts[3] <> '')
            OR (len(parts) = 4 AND parts[2] IN ('correlation', 'regression')
                AND parts[3] <> '' AND parts[4] <> '')) AS is_lookup
    FROM p),
keys AS (SELECT countrycode FROM country WHERE lower(countrycode) <> 'countrycode'),
a AS (
    SELECT l.*,
        CASE arg WHEN 'case1' THEN 'EN.ATM.CO2E.PC' WHEN 'case2' THEN 'SP.DYN.LE00.IN'
                 WHEN 'case3' THEN 'SE.ADT.LITR.ZS' END AS target,
        CASE WHEN regexp_matches(arg, '^-?[0-9]+$') THEN try_cast(arg AS BIGINT) END AS yr
    FROM l),
s AS (
    SELECT request_id, route, is_lookup, CASE
        WHEN is_root THEN 200
        WHEN NOT is_lookup THEN 404
        WHEN route = 'serie' THEN CASE
            WHEN NOT regexp_matches(key, '^[A-Z.]+$') THEN 400
            WHEN key IN (SELECT seriescode FROM series WHERE lower(seriescode) <> 'seriescode') THEN 200
            ELSE 404 END
        WHEN NOT regexp_matches(key, '[A-Z]{3}') THEN 400
        WHEN route = 'country' AND key = 'ALL' THEN
            CASE WHEN (SELECT count(*) FROM keys) > 0 THEN 200 ELSE 404 END
        WHEN route = 'country' THEN CASE WHEN key IN (SELECT countrycode FROM keys) THEN 200 ELSE 404 END
        WHEN route = 'indicator' THEN 200
        WHEN route = 'correlation' THEN CASE WHEN target IS NULL THEN 404 ELSE 200 END
        WHEN route = 'regression' THEN CASE WHEN yr IS NULL THEN 500
                                            WHEN yr NOT BETWEEN 2004 AND 2014 THEN 400 ELSE 200 END
        END AS status,
        CASE
        WHEN route = 'country' AND key = 'ALL' THEN (SELECT count(*) FROM keys)
        WHEN route = 'country' THEN 1
        WHEN route = 'serie' THEN 1
        WHEN route = 'indicator' THEN (SELECT count(*) FROM indicators i WHERE i.countrycode = a.key)
        WHEN route = 'correlation' THEN (SELECT count(*) FROM correlation_result c
                                         WHERE c.country = a.key AND c.targetcode = a.target)
        WHEN route = 'regression' THEN (SELECT count(*) FROM regression_result r
                                        WHERE r.country = a.key AND r.year = a.yr)
        END AS n
    FROM a)
SELECT request_id, CASE WHEN is_lookup THEN route ELSE '' END AS route, CAST(status AS INTEGER) AS status,
       CAST(CASE WHEN is_lookup AND status = 200 THEN n ELSE 0 END AS BIGINT) AS n_rows
FROM s
