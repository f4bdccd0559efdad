-- Orphans at the heights above each reorg's ancestor and below where it was detected.
SELECT r.seq, r.detected_at_height, r.ancestor, r.detected_at_height - r.ancestor AS depth,
       (SELECT count(DISTINCT b.id) FROM blocks b
        WHERE NOT b.is_canonical AND b.number > r.ancestor AND b.number < r.detected_at_height) AS orphaned_blocks,
       (SELECT count(DISTINCT b.id) FROM blocks b
        WHERE NOT b.is_canonical AND b.status = 'FINALIZED'
          AND b.number > r.ancestor AND b.number < r.detected_at_height) AS finalized_orphans,
       (SELECT count(DISTINCT (t.tx_hash, t.log_index)) FROM erc20_transfers t
        WHERE NOT t.is_canonical AND t.block_number > r.ancestor
          AND t.block_number < r.detected_at_height) AS lost_transfers
FROM reorg_events r
