-- Tip of the latest observation that carries one.
SELECT arg_max(tip, observed_seq) AS tip FROM header_feed WHERE tip IS NOT NULL
HAVING arg_max(tip, observed_seq) IS NOT NULL
