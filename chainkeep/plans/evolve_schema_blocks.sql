-- Older-shape blocks with status = 'PENDING'.
SELECT id, hash, number, parent_hash, timestamp, processed_at, created_at, is_canonical,
       reorg_detected_at, 'PENDING' AS status
FROM legacy_blocks
