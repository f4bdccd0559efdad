-- Deleted and remaining distinct rows when both tables lose everything above the block midpoint.
WITH p AS (SELECT (min(number) + max(number)) // 2 AS h FROM blocks),
b AS (SELECT DISTINCT * FROM blocks),
t AS (SELECT DISTINCT * FROM erc20_transfers)
SELECT 'erc20_transfers' AS table_name,
       CAST(count(*) FILTER (WHERE block_number > (SELECT h FROM p)) AS BIGINT) AS deleted,
       CAST(count(*) FILTER (WHERE block_number <= (SELECT h FROM p)) AS BIGINT) AS remaining
FROM t
UNION ALL
SELECT 'blocks',
       CAST(count(*) FILTER (WHERE number > (SELECT h FROM p)) AS BIGINT),
       CAST(count(*) FILTER (WHERE number <= (SELECT h FROM p)) AS BIGINT)
FROM b
