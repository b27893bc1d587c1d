-- Each lookup request's key checked against the services' rules. View: lookup_requests.
WITH p AS (
    SELECT request_id, string_split(regexp_extract(path, '^[^?]*', 0), '/') AS parts
    FROM lookup_requests),
l AS (
    SELECT request_id, parts[2] AS route, parts[3] AS key,
           CASE WHEN len(parts) = 4 THEN parts[4] END AS arg
    FROM p
    WHERE parts[1] = ''
      AND ((len(parts) = 3 AND parts[2] IN ('country', 'indicator', 'serie') AND parts[3] <> '')
        OR (len(parts) = 4 AND parts[2] IN ('correlation', 'regression')
            AND parts[3] <> '' AND parts[4] <> ''))),
r AS (
    SELECT *, CASE
        WHEN route <> 'serie' AND NOT regexp_matches(key, '[A-Z]{3}') THEN 'bad_country'
        WHEN route = 'serie' AND NOT regexp_matches(key, '^[A-Z.]+$') THEN 'bad_indicator'
        WHEN route = 'regression' AND NOT (regexp_matches(arg, '^-?[0-9]+$')
             AND coalesce(try_cast(arg AS BIGINT) BETWEEN 2004 AND 2014, false)) THEN 'bad_year'
        END AS reason
    FROM l)
SELECT request_id, route, key, reason IS NULL AS valid, reason FROM r
