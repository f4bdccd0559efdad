-- Canonical blocks newest first (ties by hash), positions 21 to 120.
SELECT id, hash, number, parent_hash, timestamp, position FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY number DESC, hash ASC) AS BIGINT) AS position
  FROM (SELECT DISTINCT id, hash, number, parent_hash, timestamp FROM blocks WHERE is_canonical) c) p
WHERE position > 20 AND position <= 120
