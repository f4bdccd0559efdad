-- Reorgs per depth; depths above 3 raise the deep-reorg alert.
SELECT detected_at_height - ancestor AS depth, count(*) AS reorgs, detected_at_height - ancestor > 3 AS deep
FROM reorg_events GROUP BY ALL
