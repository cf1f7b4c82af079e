-- Cycles of 50 over the pending HIGH flows in alert order.
WITH current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY write_seq DESC) AS rn
    FROM harmful_writes WHERE log_id IS NOT NULL) WHERE rn = 1
), pending AS (
  SELECT log_id, row_number() OVER (ORDER BY ingestion_time NULLS LAST, log_id) AS r FROM current
  WHERE severity = 'HIGH' AND alerted = false AND log_id NOT IN (SELECT log_id FROM alert_acks WHERE log_id IS NOT NULL)
)
SELECT log_id, CAST(ceil(r / 50.0) AS INTEGER) AS cycle, CAST(r - 50 * (ceil(r / 50.0) - 1) AS INTEGER) AS cycle_rank
FROM pending
