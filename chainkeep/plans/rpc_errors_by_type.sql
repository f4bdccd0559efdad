-- Node errors counted per label, zero included.
WITH l AS (
  SELECT CASE WHEN strpos(message, 'timeout') > 0 OR strpos(message, 'context deadline') > 0
                OR strpos(message, '429') > 0 OR strpos(message, '504') > 0
                OR strpos(message, 'header not found') > 0 OR strpos(message, 'no response') > 0
                OR strpos(message, 'connection reset by peer') > 0
              THEN 'retryable' ELSE 'fatal' END AS label
  FROM error_events WHERE origin = 'rpc')
SELECT t.type, CAST(count(l.label) AS BIGINT) AS errors
FROM (VALUES ('retryable'), ('fatal')) t(type) LEFT JOIN l ON l.label = t.type
GROUP BY t.type
