WITH dropped AS (SELECT DISTINCT tx_hash, log_index, block_number, from_address, to_address, value, token_address
                 FROM erc20_transfers WHERE NOT is_canonical),
again AS (SELECT d.tx_hash, d.log_index, min(c.block_number) AS remined_at
          FROM dropped d JOIN erc20_transfers c
            ON c.is_canonical AND lower(c.tx_hash) = lower(d.tx_hash) AND lower(c.from_address) = lower(d.from_address)
           AND lower(c.to_address) = lower(d.to_address) AND c.value = d.value
           AND (lower(c.token_address) = lower(d.token_address) OR c.token_address = '' OR d.token_address = '')
          GROUP BY ALL)
SELECT d.*, remined_at IS NOT NULL AS remined, remined_at,
       EXISTS (SELECT 1 FROM blocks b WHERE b.number = d.block_number AND NOT b.is_canonical AND b.status = 'FINALIZED') AS was_final
FROM dropped d LEFT JOIN again USING (tx_hash, log_index)
