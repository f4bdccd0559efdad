-- Canonical blocks at or below (highest canonical height - 12) become FINALIZED.
WITH p AS (SELECT max(number) - 12 AS h FROM blocks WHERE is_canonical)
SELECT DISTINCT id, hash, number, parent_hash, timestamp, processed_at, created_at, is_canonical,
       reorg_detected_at,
       CASE WHEN number <= (SELECT h FROM p) AND is_canonical AND status <> 'FINALIZED'
            THEN 'FINALIZED' ELSE status END AS status
FROM blocks
