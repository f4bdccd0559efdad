-- One block row per distinct (hash, number), block time as UTC wall clock.
SELECT DISTINCT lower(hash) AS hash, number, lower(parent_hash) AS parent_hash,
       make_timestamp(epoch_s * 1000000) AS timestamp
FROM header_feed
