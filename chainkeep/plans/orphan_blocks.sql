-- Blocks above the midpoint height orphaned with now = 2024-01-01 00:00:00.
WITH p AS (SELECT (min(number) + max(number)) // 2 AS h FROM blocks)
SELECT DISTINCT id, hash, number, parent_hash, timestamp, processed_at, created_at,
       CASE WHEN number > (SELECT h FROM p) THEN false ELSE is_canonical END AS is_canonical,
       CASE WHEN number > (SELECT h FROM p) THEN TIMESTAMP '2024-01-01 00:00:00'
            ELSE reorg_detected_at END AS reorg_detected_at,
       status
FROM blocks
