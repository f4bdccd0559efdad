-- Heights where no stored canonical hash equals the node-view hash.
WITH tip AS (SELECT arg_max(tip, observed_seq) AS tip FROM header_feed WHERE tip IS NOT NULL),
nv AS (SELECT number, lower(arg_max(hash, observed_seq)) AS hash
       FROM header_feed WHERE number <= (SELECT tip FROM tip) GROUP BY number),
sc AS (SELECT number, list(DISTINCT lower(hash)) AS hashes, count(*) AS n
       FROM (SELECT DISTINCT * FROM blocks WHERE is_canonical) c GROUP BY number)
SELECT sc.number, nv.hash AS node_hash, CAST(sc.n AS BIGINT) AS stored_canonical
FROM sc JOIN nv ON nv.number = sc.number WHERE NOT list_contains(sc.hashes, nv.hash)
