-- Distinct stored blocks after a write and a read-back of the whole height range.
SELECT DISTINCT * FROM blocks
