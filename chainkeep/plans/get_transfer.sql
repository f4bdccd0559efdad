-- Stored transfers under every (tx_hash, log_index) the node delivered.
SELECT DISTINCT t.tx_hash, t.log_index, t.from_address, t.to_address, t.value, t.block_number,
       t.token_address
FROM erc20_transfers t
WHERE EXISTS (SELECT 1 FROM log_feed l WHERE lower(l.tx_hash) = lower(t.tx_hash) AND l.log_index = t.log_index)
