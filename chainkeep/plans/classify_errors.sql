-- Retryable or fatal per error: case-sensitive substrings for rpc, SQLSTATE class 23 for db.
SELECT seq, origin,
       CASE WHEN origin = 'rpc' THEN
              CASE WHEN strpos(message, 'timeout') > 0 OR strpos(message, 'context deadline') > 0
                     OR strpos(message, '429') > 0 OR strpos(message, '504') > 0
                     OR strpos(message, 'header not found') > 0 OR strpos(message, 'no response') > 0
                     OR strpos(message, 'connection reset by peer') > 0
                   THEN 'retryable' ELSE 'fatal' END
            WHEN origin = 'db' THEN
              CASE WHEN coalesce(starts_with(sqlstate, '23'), false) THEN 'fatal' ELSE 'retryable' END
       END AS label
FROM error_events
