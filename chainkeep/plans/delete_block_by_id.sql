-- Blocks left after deleting the ids named by correction requests.
SELECT DISTINCT * FROM blocks WHERE id NOT IN (SELECT id FROM block_corrections)
