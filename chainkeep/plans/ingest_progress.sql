-- Rows processed, and height and tip of the latest event by seq.
SELECT CAST(count(*) AS BIGINT) AS blocks_processed, arg_max(number, seq) AS current_block_height,
       arg_max(tip, seq) AS chain_tip_height
FROM block_events HAVING count(*) > 0
