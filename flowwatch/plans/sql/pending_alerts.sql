-- Current HIGH documents that are neither alerted nor acknowledged.
WITH current AS (
  SELECT * EXCLUDE (rn, write_seq) FROM (
    SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY write_seq DESC) AS rn
    FROM harmful_writes WHERE log_id IS NOT NULL) WHERE rn = 1
)
SELECT * FROM current
WHERE severity = 'HIGH' AND alerted = false AND log_id NOT IN (SELECT log_id FROM alert_acks WHERE log_id IS NOT NULL)
