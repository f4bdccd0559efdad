-- Canonical transfers whose stored height differs from the lowest node-view block carrying the log.
WITH tip AS (SELECT arg_max(tip, observed_seq) AS tip FROM header_feed WHERE tip IS NOT NULL),
nv AS (SELECT number, lower(arg_max(hash, observed_seq)) AS hash
       FROM header_feed WHERE number <= (SELECT tip FROM tip) GROUP BY number),
node AS (SELECT lower(l.tx_hash) AS tx_hash, l.log_index, min(l.block_number) AS node_block_number
         FROM log_feed l JOIN nv ON nv.number = l.block_number AND nv.hash = lower(l.block_hash)
         WHERE l.removed IS NOT TRUE GROUP BY 1, 2),
t AS (SELECT DISTINCT lower(tx_hash) AS tx_hash, log_index, block_number FROM erc20_transfers WHERE is_canonical)
SELECT t.tx_hash, t.log_index, t.block_number AS stored_block_number, node.node_block_number
FROM t JOIN node USING (tx_hash, log_index) WHERE t.block_number <> node.node_block_number
