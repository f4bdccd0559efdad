-- Every landed header observation, hashes lowercased, repeats kept.
SELECT number, lower(hash) AS hash, lower(parent_hash) AS parent_hash, epoch_s, observed_seq, tip
FROM header_feed
