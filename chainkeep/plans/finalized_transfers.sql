-- Canonical transfers at heights holding a canonical FINALIZED block.
SELECT DISTINCT tx_hash, log_index, block_number, from_address, to_address, value, token_address
FROM erc20_transfers
WHERE is_canonical
  AND block_number IN (SELECT number FROM blocks WHERE is_canonical AND status = 'FINALIZED')
