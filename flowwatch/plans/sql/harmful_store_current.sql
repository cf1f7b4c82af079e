-- Current harmful document per log_id: the write with the largest write_seq.
SELECT log_id, id, ingestion_time, producer_timestamp, dur, proto, service, state, spkts, dpkts, sbytes, dbytes,
       rate, sttl, dttl, sload, dload, attack_cat, label, threat_label, severity, is_harmful, alerted
FROM (
  SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY write_seq DESC) AS rn
  FROM harmful_writes WHERE log_id IS NOT NULL
) WHERE rn = 1
