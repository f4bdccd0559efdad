-- Highest canonical stored height; no row when there is none.
SELECT max(number) AS number FROM blocks WHERE is_canonical HAVING max(number) IS NOT NULL
