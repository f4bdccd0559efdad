-- Blocks at or below the midpoint height.
WITH p AS (SELECT (min(number) + max(number)) // 2 AS h FROM blocks)
SELECT DISTINCT * FROM blocks WHERE number <= (SELECT h FROM p)
