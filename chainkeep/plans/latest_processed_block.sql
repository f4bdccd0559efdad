-- The checkpoint: highest canonical stored height with processed_at set.
SELECT max(number) AS number FROM blocks
WHERE is_canonical AND processed_at IS NOT NULL HAVING max(number) IS NOT NULL
