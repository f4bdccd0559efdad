-- Distinct stored blocks, orphans included (rows equal in id are copies).
SELECT CAST(count(DISTINCT id) AS BIGINT) AS blocks FROM blocks
