-- Ancestor below the resume height n: highest height in [n - 1001, n - 1] where hashes agree.
WITH tip AS (SELECT arg_max(tip, observed_seq) AS tip FROM header_feed WHERE tip IS NOT NULL),
nv AS (SELECT number, lower(arg_max(hash, observed_seq)) AS hash
       FROM header_feed WHERE number <= (SELECT tip FROM tip) GROUP BY number),
cp AS (SELECT nullif(max(number), 0) AS c FROM blocks WHERE is_canonical AND processed_at IS NOT NULL),
n AS (SELECT coalesce((SELECT c FROM cp) + 1, 0) AS n),
sc AS (SELECT number, list(DISTINCT lower(hash)) AS hashes FROM blocks WHERE is_canonical GROUP BY number),
win AS (SELECT r.number, sc.hashes, nv.hash AS node_hash
        FROM (SELECT unnest(range(greatest((SELECT n FROM n) - 1001, 0), (SELECT n FROM n))) AS number) r
        LEFT JOIN sc ON sc.number = r.number LEFT JOIN nv ON nv.number = r.number),
a AS (SELECT max(number) FILTER (WHERE list_contains(hashes, node_hash)) AS ancestor,
             max(number) FILTER (WHERE hashes IS NULL OR node_hash IS NULL) AS top_missing FROM win)
SELECT (SELECT n FROM n) AS n, ancestor, (SELECT n FROM n) - ancestor AS depth FROM a
WHERE ancestor IS NOT NULL AND (top_missing IS NULL OR top_missing < ancestor)
