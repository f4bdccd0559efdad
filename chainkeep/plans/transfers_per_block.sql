-- Canonical transfers per canonical stored block, zero included.
WITH t AS (
  SELECT block_number, count(*) AS n
  FROM (SELECT DISTINCT block_number, tx_hash, log_index FROM erc20_transfers WHERE is_canonical) k
  GROUP BY block_number)
SELECT b.hash, b.number, CAST(coalesce(t.n, 0) AS BIGINT) AS transfers
FROM (SELECT DISTINCT hash, number FROM blocks WHERE is_canonical) b
LEFT JOIN t ON t.block_number = b.number
