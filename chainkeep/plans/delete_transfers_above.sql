-- Transfers at or below the midpoint of their height range.
WITH p AS (SELECT (min(block_number) + max(block_number)) // 2 AS h FROM erc20_transfers)
SELECT DISTINCT * FROM erc20_transfers WHERE block_number <= (SELECT h FROM p)
