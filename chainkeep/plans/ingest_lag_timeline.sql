-- Every tick; it advanced finality if h = tip - 12 is positive and above the h of all ticks of its run with a lower seq.
SELECT run_id, seq, tip, checkpoint, tip - checkpoint AS lag,
       coalesce(tip - 12 > 0 AND tip - 12 > coalesce(max(tip - 12) OVER (
           PARTITION BY run_id ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), false) AS advanced
FROM finality_ticks
