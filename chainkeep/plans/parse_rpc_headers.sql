-- Typed headers from block response lines that are one JSON object with a complete result object.
WITH b AS (
  SELECT line_id, landed_at,
         json_extract_string(body, '$.result.number') AS n,
         json_extract_string(body, '$.result.hash') AS h,
         json_extract_string(body, '$.result.parentHash') AS p,
         json_extract_string(body, '$.result.timestamp') AS t
  FROM rpc_lines
  WHERE method = 'eth_getBlockByNumber' AND trim(body) <> '' AND json_valid(body)
    AND json_type(body) = 'OBJECT'
    AND coalesce(json_type(body, '$.error'), 'NULL') = 'NULL'
    AND json_type(body, '$.result') = 'OBJECT')
SELECT line_id, CAST(n AS BIGINT) AS number, lower(h) AS hash, lower(p) AS parent_hash,
       CAST(t AS BIGINT) AS epoch_s, landed_at
FROM b
WHERE regexp_full_match(n, '0[xX]0*[0-9a-fA-F]{1,15}') AND regexp_full_match(t, '0[xX]0*[0-9a-fA-F]{1,15}')
  AND h IS NOT NULL AND p IS NOT NULL
