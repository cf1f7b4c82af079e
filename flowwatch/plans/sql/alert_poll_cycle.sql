-- One alert cycle: the outbox rows of the 50 oldest pending HIGH flows.
WITH current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY write_seq DESC) AS rn
    FROM harmful_writes WHERE log_id IS NOT NULL) WHERE rn = 1
), pending AS (
  SELECT *, row_number() OVER (ORDER BY ingestion_time NULLS LAST, log_id) AS r FROM current
  WHERE severity = 'HIGH' AND alerted = false AND log_id NOT IN (SELECT log_id FROM alert_acks WHERE log_id IS NOT NULL)
)
SELECT CAST(r AS INTEGER) AS cycle_rank, log_id,
  '[ALERT] ' || coalesce(threat_label, 'THREAT') || ' detected — severity ' || coalesce(severity, 'None') AS subject,
  'THREAT DETECTED' || chr(10) || '' || chr(10)
  || 'log_id:        ' || coalesce(log_id, 'None') || chr(10)
  || 'threat_label:  ' || coalesce(threat_label, 'None') || chr(10)
  || 'severity:      ' || coalesce(severity, 'None') || chr(10)
  || 'protocol:      ' || coalesce(proto, 'None') || chr(10)
  || 'service:       ' || coalesce(service, 'None') || chr(10)
  || 'state:         ' || coalesce(state, 'None') || chr(10)
  || 'attack_cat:    ' || coalesce(attack_cat, 'None') || chr(10)
  || 'ingestion_time:' || coalesce(strftime(ingestion_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ'), 'None') AS body
FROM pending WHERE r <= 50
