-- Stored blocks under the ids named by operator correction requests.
SELECT DISTINCT id, hash, number, parent_hash, timestamp FROM blocks
WHERE id IN (SELECT id FROM block_corrections)
