-- Blocks left after deleting, by hash, every block stored as an orphan.
SELECT DISTINCT * FROM blocks
WHERE lower(hash) NOT IN (SELECT lower(hash) FROM blocks WHERE NOT is_canonical)
