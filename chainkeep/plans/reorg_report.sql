-- Reorg count, deep reorgs (depth > 3) and the largest depth.
SELECT CAST(count(*) AS BIGINT) AS reorgs,
       CAST(count(*) FILTER (WHERE detected_at_height - ancestor > 3) AS BIGINT) AS deep_reorgs,
       max(detected_at_height - ancestor) AS max_depth
FROM reorg_events
