-- Transfers above the midpoint of their height range orphaned with now = 2024-01-01 00:00:00.
WITH p AS (SELECT (min(block_number) + max(block_number)) // 2 AS h FROM erc20_transfers)
SELECT DISTINCT tx_hash, log_index, block_number, from_address, to_address, value,
       CASE WHEN block_number > (SELECT h FROM p) THEN false ELSE is_canonical END AS is_canonical,
       CASE WHEN block_number > (SELECT h FROM p) THEN TIMESTAMP '2024-01-01 00:00:00'
            ELSE reorg_detected_at END AS reorg_detected_at,
       token_address
FROM erc20_transfers
