-- Blocks per hour of processing, and their delay behind block time in seconds.
SELECT date_trunc('hour', processed_at) AS hour, count(*) AS blocks, count(*) / 3600 AS blocks_per_s,
       avg(date_diff('microsecond', timestamp, processed_at)) / 1e6 AS avg_delay_s,
       max(date_diff('microsecond', timestamp, processed_at)) / 1e6 AS max_delay_s
FROM (SELECT DISTINCT ON (id) * FROM blocks WHERE processed_at IS NOT NULL)
GROUP BY ALL
