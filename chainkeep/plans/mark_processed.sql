-- Every unstamped block stamped with now = 2024-01-01 00:00:00.
SELECT DISTINCT id, hash, number, parent_hash, timestamp,
       coalesce(processed_at, TIMESTAMP '2024-01-01 00:00:00') AS processed_at,
       created_at, is_canonical, reorg_detected_at, status
FROM blocks
