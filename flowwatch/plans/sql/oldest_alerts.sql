-- The 50 oldest pending HIGH alerts, ties by log_id.
WITH current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY write_seq DESC) AS rn
    FROM harmful_writes WHERE log_id IS NOT NULL) WHERE rn = 1
), pending AS (
  SELECT * FROM current
  WHERE severity = 'HIGH' AND alerted = false AND log_id NOT IN (SELECT log_id FROM alert_acks WHERE log_id IS NOT NULL)
)
SELECT CAST(row_number() OVER (ORDER BY ingestion_time NULLS LAST, log_id) AS INTEGER) AS alert_rank,
       log_id, ingestion_time, threat_label, severity
FROM pending ORDER BY ingestion_time NULLS LAST, log_id LIMIT 50
