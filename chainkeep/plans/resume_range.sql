-- Checkpoint + 1 (start block 0 without one) up to tip - 12.
WITH tip AS (SELECT arg_max(tip, observed_seq) AS tip FROM header_feed WHERE tip IS NOT NULL),
cp AS (SELECT nullif(max(number), 0) AS c FROM blocks WHERE is_canonical AND processed_at IS NOT NULL)
SELECT coalesce((SELECT c FROM cp) + 1, 0) AS start_height, tip - 12 AS end_height
FROM tip WHERE tip IS NOT NULL
