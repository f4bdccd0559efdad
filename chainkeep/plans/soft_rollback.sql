-- Flagged and still-canonical distinct rows when both tables are orphaned above the block midpoint.
WITH p AS (SELECT (min(number) + max(number)) // 2 AS h FROM blocks),
b AS (SELECT DISTINCT * FROM blocks),
t AS (SELECT DISTINCT * FROM erc20_transfers)
SELECT 'blocks' AS table_name,
       CAST(count(*) FILTER (WHERE number > (SELECT h FROM p)) AS BIGINT) AS flagged,
       CAST(count(*) FILTER (WHERE number <= (SELECT h FROM p) AND is_canonical) AS BIGINT) AS remaining_canonical
FROM b
UNION ALL
SELECT 'erc20_transfers',
       CAST(count(*) FILTER (WHERE block_number > (SELECT h FROM p)) AS BIGINT),
       CAST(count(*) FILTER (WHERE block_number <= (SELECT h FROM p) AND is_canonical) AS BIGINT)
FROM t
