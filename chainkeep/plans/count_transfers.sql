-- Distinct stored transfer keys, orphans included.
SELECT CAST(count(*) AS BIGINT) AS transfers
FROM (SELECT DISTINCT tx_hash, log_index FROM erc20_transfers) k
