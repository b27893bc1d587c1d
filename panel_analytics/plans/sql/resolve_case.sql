WITH p AS (
    SELECT request_id, string_split(regexp_extract(path, '^[^?]*', 0), '/') AS parts
    FROM lookup_requests)
SELECT request_id, parts[4] AS "case",
       CASE parts[4] WHEN 'case1' THEN 'EN.ATM.CO2E.PC' WHEN 'case2' THEN 'SP.DYN.LE00.IN'
                     WHEN 'case3' THEN 'SE.ADT.LITR.ZS' END AS targetcode
FROM p
WHERE parts[1] = '' AND len(parts) = 4 AND parts[2] = 'correlation' AND parts[3] <> '' AND parts[4] <> ''
