-- Node-view blocks from the lowest height up to tip - 12.
WITH tip AS (SELECT arg_max(tip, observed_seq) AS tip FROM header_feed WHERE tip IS NOT NULL)
SELECT number, lower(arg_max(hash, observed_seq)) AS hash, lower(arg_max(parent_hash, observed_seq)) AS parent_hash,
       arg_max(epoch_s, observed_seq) AS epoch_s, max(observed_seq) AS observed_seq
FROM header_feed WHERE number <= (SELECT tip FROM tip) - 12 GROUP BY number
