-- The cleaned panel upserted with accepted posts of known countries, the latest post per key
-- winning (received_at, then post_id); outcomes as in append_observations.sql.
-- Views: posted_observations, indicators, country.
WITH p AS (
    SELECT post_id, any_value(body) AS body, any_value(received_at) AS received_at
    FROM posted_observations GROUP BY post_id),
v AS (
    SELECT post_id, received_at, CASE WHEN coalesce(json_valid(body), false) THEN body END AS body
    FROM p),
j AS (
    -- Bodies that are not one JSON object are replaced by NULL before any field is read.
    SELECT post_id, received_at, coalesce(json_type(body) = 'OBJECT', false) AS is_object,
           CASE WHEN json_type(body) = 'OBJECT' THEN body END AS body
    FROM v),
f AS (
    SELECT post_id, received_at, is_object,
           body->>'$.countryname' AS countryname,
           body->>'$.countrycode' AS countrycode,
           body->>'$.indicatorname' AS indicatorname,
           body->>'$.indicatorcode' AS indicatorcode,
           json_type(body, '$.year') AS year_type,
           body->>'$.year' AS year_text,
           json_type(body, '$.value') AS value_type,
           body->>'$.value' AS value_text
    FROM j),
r AS (
    SELECT *, CASE
        WHEN NOT is_object THEN 'not_json'
        WHEN coalesce(countryname, '') = '' OR coalesce(indicatorname, '') = ''
             OR coalesce(indicatorcode, '') = '' THEN 'empty_field'
        WHEN countrycode IS NULL OR length(countrycode) <> 3 THEN 'bad_country'
        WHEN NOT regexp_full_match(indicatorcode, '[A-Z.]+') THEN 'bad_indicator'
        WHEN NOT coalesce(year_type IN ('BIGINT', 'UBIGINT', 'HUGEINT')
                          OR (year_type = 'VARCHAR' AND regexp_full_match(year_text, '-?[0-9]+')),
                          false)
             THEN 'bad_year'
        WHEN value_type IS NOT NULL AND value_type <> 'NULL'
             AND NOT coalesce(value_type IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
                              OR (value_type = 'VARCHAR'
                                  AND regexp_full_match(value_text, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')),
                              false)
             THEN 'bad_value'
        END AS reason
    FROM f),
outcomes AS (
    SELECT post_id, received_at,
           CASE WHEN reason IS NULL THEN countryname END AS countryname,
           CASE WHEN reason IS NULL THEN countrycode END AS countrycode,
           CASE WHEN reason IS NULL THEN indicatorname END AS indicatorname,
           CASE WHEN reason IS NULL THEN indicatorcode END AS indicatorcode,
           CASE WHEN reason IS NULL THEN try_cast(year_text AS INTEGER) END AS year,
           CASE WHEN reason IS NULL AND value_type <> 'NULL' THEN try_cast(value_text AS DOUBLE) END AS value,
           reason
    FROM r)
,
keys AS (SELECT countrycode FROM country WHERE lower(countrycode) <> 'countrycode'),
panel AS (
    SELECT countrycode, indicatorcode, year, avg(value) AS value FROM indicators
    WHERE year IS NOT NULL AND value IS NOT NULL AND CAST(value AS VARCHAR) <> 'nan'
      AND countrycode IN (SELECT countrycode FROM keys)
    GROUP BY countrycode, indicatorcode, year),
posts AS (
    SELECT countrycode, indicatorcode, year, arg_max(value, (received_at, post_id)) AS value
    FROM outcomes
    WHERE reason IS NULL AND value IS NOT NULL AND countrycode IN (SELECT countrycode FROM keys)
    GROUP BY countrycode, indicatorcode, year)
SELECT coalesce(p.countrycode, q.countrycode) AS countrycode,
       coalesce(p.indicatorcode, q.indicatorcode) AS indicatorcode,
       coalesce(p.year, q.year) AS year,
       CASE WHEN q.countrycode IS NOT NULL THEN q.value ELSE p.value END AS value,
       CASE WHEN q.countrycode IS NOT NULL THEN 'posted' ELSE 'panel' END AS source
FROM panel p FULL OUTER JOIN posts q
  ON q.countrycode = p.countrycode AND q.indicatorcode = p.indicatorcode AND q.year = p.year
