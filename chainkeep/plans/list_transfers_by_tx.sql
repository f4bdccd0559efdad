-- Per delivered transaction, its stored transfers by log_index at positions 2 to 4.
SELECT tx_hash, log_index, from_address, to_address, value, block_number, token_address, position FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY lower(tx_hash) ORDER BY log_index) AS BIGINT) AS position
  FROM (SELECT DISTINCT tx_hash, log_index, from_address, to_address, value, block_number, token_address
        FROM erc20_transfers WHERE lower(tx_hash) IN (SELECT lower(tx_hash) FROM log_feed)) k) p
WHERE position > 1 AND position <= 4
