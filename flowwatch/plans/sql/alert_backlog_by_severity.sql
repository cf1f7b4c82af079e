-- Alert backlog per severity and threat label.
WITH current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY write_seq DESC) AS rn
    FROM harmful_writes WHERE log_id IS NOT NULL) WHERE rn = 1
), docs AS (
  SELECT c.*, a.log_id IS NOT NULL AS acked FROM current c
  LEFT JOIN (SELECT DISTINCT log_id FROM alert_acks) a ON a.log_id = c.log_id
)
SELECT severity, threat_label, count(*) AS docs,
       count(*) FILTER (WHERE alerted = false AND NOT acked) AS pending,
       count(*) FILTER (WHERE acked) AS acked,
       count(*) FILTER (WHERE alerted) AS flagged,
       min(ingestion_time) FILTER (WHERE alerted = false AND NOT acked) AS oldest_pending
FROM docs GROUP BY severity, threat_label
