-- Daily requests and rows returned per route ('' for '/' and non-lookups) and status.
-- The per-request answers are those of answer_lookup_requests, recomputed here in short form.
WITH p AS (
    SELECT request_id, requested_at, string_split(regexp_extract(path, '^[^?]*', 0), '/') AS parts,
           regexp_extract(path, '^[^?]*', 0) = '/' AS is_root
    FROM lookup_requests),
l AS (
    SELECT *, parts[1] = '' AND (
               (len(parts) = 3 AND parts[2] IN ('country', 'indicator', 'serie') AND parts[3] <> '')
            OR (len(parts) = 4 AND parts[2] IN ('correlation', 'regression')
                AND parts[3] <> '' AND parts[4] <> '')) AS is_lookup,
           parts[2] AS route0, parts[3] AS key, parts[4] AS arg
    FROM p),
keys AS (SELECT countrycode FROM country WHERE lower(countrycode) <> 'countrycode'),
a AS (
    SELECT l.*, CASE arg WHEN 'case1' THEN 'EN.ATM.CO2E.PC' WHEN 'case2' THEN 'SP.DYN.LE00.IN'
                         WHEN 'case3' THEN 'SE.ADT.LITR.ZS' END AS target,
           CASE WHEN regexp_matches(arg, '^-?[0-9]+$') THEN try_cast(arg AS BIGINT) END AS yr
    FROM l),
s AS (
    SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, CASE WHEN is_lookup THEN route0 ELSE '' END AS route,
        CASE
        WHEN is_root THEN 200
        WHEN NOT is_lookup THEN 404
        WHEN route0 = 'serie' THEN CASE
            WHEN NOT regexp_matches(key, '^[A-Z.]+$') THEN 400
            WHEN key IN (SELECT seriescode FROM series WHERE lower(seriescode) <> 'seriescode') THEN 200
            ELSE 404 END
        WHEN NOT regexp_matches(key, '[A-Z]{3}') THEN 400
        WHEN route0 = 'country' AND key = 'ALL' THEN
            CASE WHEN (SELECT count(*) FROM keys) > 0 THEN 200 ELSE 404 END
        WHEN route0 = 'country' THEN CASE WHEN key IN (SELECT countrycode FROM keys) THEN 200 ELSE 404 END
        WHEN route0 = 'indicator' THEN 200
        WHEN route0 = 'correlation' THEN CASE WHEN target IS NULL THEN 404 ELSE 200 END
        WHEN route0 = 'regression' THEN CASE WHEN yr IS NULL THEN 500
                                             WHEN yr NOT BETWEEN 2004 AND 2014 THEN 400 ELSE 200 END
        END AS status,
        CASE
        WHEN route0 = 'country' AND key = 'ALL' THEN (SELECT count(*) FROM keys)
        WHEN route0 IN ('country', 'serie') THEN 1
        WHEN route0 = 'indicator' THEN (SELECT count(*) FROM indicators i WHERE i.countrycode = a.key)
        WHEN route0 = 'correlation' THEN (SELECT count(*) FROM correlation_result c
                                          WHERE c.country = a.key AND c.targetcode = a.target)
        WHEN route0 = 'regression' THEN (SELECT count(*) FROM regression_result r
                                         WHERE r.country = a.key AND r.year = a.yr)
        END AS n, is_lookup
    FROM a)
SELECT day, route, CAST(status AS INTEGER) AS status, count(*) AS n_requests,
       sum(CASE WHEN is_lookup AND status = 200 THEN n ELSE 0 END) AS rows_returned
FROM s GROUP BY day, route, status
