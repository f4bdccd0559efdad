-- Stored blocks under any hash the node was observed with (any case).
SELECT DISTINCT id, hash, number, parent_hash, timestamp FROM blocks
WHERE lower(hash) IN (SELECT lower(hash) FROM header_feed)
