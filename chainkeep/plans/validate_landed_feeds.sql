-- Rows of the landed feeds breaking each format, matching or repeat rule, zeros included.
WITH known AS (SELECT DISTINCT number, lower(hash) AS hash FROM header_feed),
h AS (
  SELECT count(*) FILTER (WHERE NOT (coalesce(regexp_full_match(hash, '0x[0-9a-fA-F]{64}'), false)
                                     AND coalesce(regexp_full_match(parent_hash, '0x[0-9a-fA-F]{64}'), false))) AS hash_format,
         count(*) FILTER (WHERE tip IS NULL) AS tip_null,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM header_feed) d) AS repeat
  FROM header_feed),
l AS (
  SELECT count(*) FILTER (WHERE NOT coalesce(regexp_full_match(tx_hash, '0x[0-9a-fA-F]{64}'), false)
                             OR (block_hash IS NOT NULL AND NOT regexp_full_match(block_hash, '0x[0-9a-fA-F]{64}'))) AS hash_format,
         count(*) FILTER (WHERE block_hash IS NULL) AS block_hash_null,
         count(*) FILTER (WHERE address <> lower(address)) AS address_case,
         count(*) FILTER (WHERE topics IS NULL OR len(topics) > 4
                             OR len(list_filter(topics, lambda t: NOT coalesce(regexp_full_match(t, '0x[0-9a-fA-F]{64}'), false))) > 0) AS topics_format,
         count(*) FILTER (WHERE NOT coalesce(regexp_full_match(data, '0x([0-9a-fA-F]{2})*'), false)) AS data_format,
         count(*) FILTER (WHERE block_hash IS NOT NULL AND NOT EXISTS (
             SELECT 1 FROM known k WHERE k.number = log_feed.block_number AND k.hash = lower(log_feed.block_hash))) AS unmatched,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM log_feed) d) AS repeat
  FROM log_feed)
SELECT 'header_feed' AS table_name, 'hash_format' AS rule, CAST(hash_format AS BIGINT) AS rows FROM h
UNION ALL SELECT 'header_feed', 'tip_null', CAST(tip_null AS BIGINT) FROM h
UNION ALL SELECT 'header_feed', 'repeat', CAST(repeat AS BIGINT) FROM h
UNION ALL SELECT 'log_feed', 'hash_format', CAST(hash_format AS BIGINT) FROM l
UNION ALL SELECT 'log_feed', 'block_hash_null', CAST(block_hash_null AS BIGINT) FROM l
UNION ALL SELECT 'log_feed', 'address_case', CAST(address_case AS BIGINT) FROM l
UNION ALL SELECT 'log_feed', 'topics_format', CAST(topics_format AS BIGINT) FROM l
UNION ALL SELECT 'log_feed', 'data_format', CAST(data_format AS BIGINT) FROM l
UNION ALL SELECT 'log_feed', 'unmatched', CAST(unmatched AS BIGINT) FROM l
UNION ALL SELECT 'log_feed', 'repeat', CAST(repeat AS BIGINT) FROM l
