-- Alerts (lag > 24) on ticks whose h = tip - 12 is positive and above every earlier h of the run.
WITH t AS (SELECT DISTINCT * FROM finality_ticks),
w AS (SELECT *, tip - 12 AS h,
             max(tip - 12) OVER (PARTITION BY run_id ORDER BY seq
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
      FROM t)
SELECT run_id, seq, tip, checkpoint, tip - checkpoint AS lag FROM w
WHERE h > 0 AND h > greatest(coalesce(earlier, 0), 0) AND checkpoint IS NOT NULL
  AND tip - checkpoint > 24
