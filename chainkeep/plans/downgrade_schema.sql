-- Transfers in the older shape, without token_address.
SELECT tx_hash, log_index, block_number, from_address, to_address, value, is_canonical, reorg_detected_at
FROM erc20_transfers
