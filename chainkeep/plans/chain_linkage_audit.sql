-- Broken parent links, gaps and doubled heights among distinct canonical stored blocks.
WITH c AS (SELECT DISTINCT id, number, lower(hash) AS hash, lower(parent_hash) AS parent_hash
           FROM blocks WHERE is_canonical),
per AS (SELECT number, list(DISTINCT hash) AS hashes, count(*) AS n FROM c GROUP BY number),
lowest AS (SELECT min(number) AS m FROM c)
SELECT DISTINCT c.number, c.hash, 'parent_mismatch' AS issue
FROM c JOIN per p ON p.number = c.number - 1 WHERE NOT list_contains(p.hashes, c.parent_hash)
UNION
SELECT DISTINCT c.number, c.hash, 'gap_before' FROM c LEFT JOIN per p ON p.number = c.number - 1
WHERE p.number IS NULL AND c.number <> (SELECT m FROM lowest)
UNION
SELECT DISTINCT c.number, c.hash, 'two_canonical' FROM c JOIN per p ON p.number = c.number WHERE p.n >= 2
