-- Canonical stored blocks at every node-view height.
WITH tip AS (SELECT arg_max(tip, observed_seq) AS tip FROM header_feed WHERE tip IS NOT NULL),
view_heights AS (SELECT DISTINCT number FROM header_feed WHERE number <= (SELECT tip FROM tip))
SELECT DISTINCT id, hash, number, parent_hash, timestamp FROM blocks
WHERE is_canonical AND number IN (SELECT number FROM view_heights)
