-- Stored rows breaking the table rules, one row per table, rule and offending key.
WITH bk AS (
  SELECT *, coalesce(hash, '') || ':' || coalesce(CAST(number AS VARCHAR), '') AS key_text FROM blocks),
tk AS (
  SELECT *, coalesce(tx_hash, '') || ':' || coalesce(CAST(log_index AS VARCHAR), '') AS key_text
  FROM erc20_transfers),
block_rules AS (
  SELECT key_text, 'not_null' AS rule FROM bk
  WHERE id IS NULL OR hash IS NULL OR number IS NULL OR parent_hash IS NULL OR timestamp IS NULL
     OR created_at IS NULL OR is_canonical IS NULL OR status IS NULL
  UNION ALL
  SELECT key_text, 'hash_format' FROM bk
  WHERE hash IS NOT NULL AND parent_hash IS NOT NULL
    AND NOT (regexp_full_match(hash, '0x[0-9a-f]{64}') AND regexp_full_match(parent_hash, '0x[0-9a-f]{64}'))
  UNION ALL
  SELECT key_text, 'status_domain' FROM bk WHERE status IS NOT NULL AND status NOT IN ('PENDING', 'FINALIZED')),
transfer_rules AS (
  SELECT key_text, 'not_null' AS rule FROM tk
  WHERE tx_hash IS NULL OR log_index IS NULL OR block_number IS NULL OR from_address IS NULL
     OR to_address IS NULL OR value IS NULL OR is_canonical IS NULL OR token_address IS NULL
  UNION ALL
  SELECT key_text, 'hash_format' FROM tk
  WHERE tx_hash IS NOT NULL AND NOT regexp_full_match(tx_hash, '0x[0-9a-f]{64}')
  UNION ALL
  SELECT key_text, 'address_format' FROM tk
  WHERE (from_address IS NOT NULL AND NOT regexp_full_match(from_address, '0x[0-9a-f]{40}'))
     OR (to_address IS NOT NULL AND NOT regexp_full_match(to_address, '0x[0-9a-f]{40}'))
     OR (token_address IS NOT NULL AND token_address <> '' AND NOT regexp_full_match(token_address, '0x[0-9a-f]{40}'))
  UNION ALL
  SELECT key_text, 'value_format' FROM tk
  WHERE value IS NOT NULL AND NOT regexp_full_match(value, '0|[1-9][0-9]*'))
SELECT 'blocks' AS table_name, rule, key_text, CAST(count(*) AS BIGINT) AS rows FROM block_rules GROUP BY rule, key_text
UNION ALL
SELECT 'blocks', 'key_unique', key_text, CAST(count(*) AS BIGINT) FROM bk GROUP BY hash, number, key_text HAVING count(*) > 1
UNION ALL
SELECT 'blocks', 'one_canonical', coalesce(CAST(number AS VARCHAR), ''), CAST(count(*) AS BIGINT)
FROM (SELECT DISTINCT * FROM blocks WHERE is_canonical) c GROUP BY number HAVING count(*) > 1
UNION ALL
SELECT 'erc20_transfers', rule, key_text, CAST(count(*) AS BIGINT) FROM transfer_rules GROUP BY rule, key_text
UNION ALL
SELECT 'erc20_transfers', 'key_unique', key_text, CAST(count(*) AS BIGINT) FROM tk
GROUP BY tx_hash, log_index, key_text HAVING count(*) > 1
