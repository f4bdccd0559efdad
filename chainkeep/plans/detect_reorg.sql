-- Node-view blocks whose parent differs from the block one height below (view first, else stored canonical).
WITH tip AS (SELECT arg_max(tip, observed_seq) AS tip FROM header_feed WHERE tip IS NOT NULL),
nv AS (SELECT number, lower(arg_max(hash, observed_seq)) AS hash,
              lower(arg_max(parent_hash, observed_seq)) AS parent_hash
       FROM header_feed WHERE number <= (SELECT tip FROM tip) GROUP BY number),
sc AS (SELECT number, list(DISTINCT lower(hash)) AS hashes FROM blocks WHERE is_canonical GROUP BY number)
SELECT b.number, b.parent_hash, p.hash IS NOT NULL AS prev_from_batch
FROM nv b LEFT JOIN nv p ON p.number = b.number - 1 LEFT JOIN sc s ON s.number = b.number - 1
WHERE (p.hash IS NOT NULL AND b.parent_hash <> p.hash)
   OR (p.hash IS NULL AND s.hashes IS NOT NULL AND NOT list_contains(s.hashes, b.parent_hash))
