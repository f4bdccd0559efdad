-- Next blocks after upserting the whole node view with now = 2024-01-01 00:00:00.
WITH tip AS (SELECT arg_max(tip, observed_seq) AS tip FROM header_feed WHERE tip IS NOT NULL),
nv AS (SELECT number, lower(arg_max(hash, observed_seq)) AS hash,
              lower(arg_max(parent_hash, observed_seq)) AS parent_hash,
              make_timestamp(arg_max(epoch_s, observed_seq) * 1000000) AS timestamp
       FROM header_feed WHERE number <= (SELECT tip FROM tip) GROUP BY number),
s AS (SELECT DISTINCT * FROM blocks),
base AS (SELECT coalesce(max(id), 0) AS m FROM s),
start AS (SELECT min(number) AS m FROM nv),
hit AS (SELECT s.id FROM s JOIN nv ON nv.hash = lower(s.hash) AND nv.number = s.number)
SELECT id, hash, number, parent_hash, timestamp, processed_at, created_at,
       CASE WHEN id IN (SELECT id FROM hit) THEN true ELSE is_canonical END AS is_canonical,
       CASE WHEN id IN (SELECT id FROM hit) THEN NULL ELSE reorg_detected_at END AS reorg_detected_at,
       status
FROM s
UNION ALL
SELECT (SELECT m FROM base) + nv.number - (SELECT m FROM start) + 1, nv.hash, nv.number, nv.parent_hash,
       nv.timestamp, NULL, TIMESTAMP '2024-01-01 00:00:00', true, NULL, 'PENDING'
FROM nv WHERE NOT EXISTS (SELECT 1 FROM s WHERE lower(s.hash) = nv.hash AND s.number = nv.number)
