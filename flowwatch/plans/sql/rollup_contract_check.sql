-- Rollup rows the reporting table rejects, one row per rule broken.
WITH current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY write_seq DESC) AS rn
    FROM harmful_writes WHERE log_id IS NOT NULL) WHERE rn = 1
), flows AS (
  SELECT ingestion_time, proto, threat_label FROM normal_flows
  UNION ALL SELECT ingestion_time, proto, threat_label FROM current
), r AS (
  SELECT date_trunc('hour', ingestion_time) AS rollup_hour, proto AS protocol, threat_label, count(*) AS total_events
  FROM flows GROUP BY ALL
)
SELECT 'null_key' AS rule, rollup_hour, protocol, threat_label FROM r
  WHERE rollup_hour IS NULL OR protocol IS NULL OR threat_label IS NULL
UNION ALL
SELECT 'too_long', rollup_hour, protocol, threat_label FROM r
  WHERE length(protocol) > 32 OR length(threat_label) > 32
UNION ALL
SELECT 'null_total_events', rollup_hour, protocol, threat_label FROM r WHERE total_events IS NULL
UNION ALL
SELECT 'duplicate_key', rollup_hour, protocol, threat_label FROM r
  GROUP BY rollup_hour, protocol, threat_label HAVING count(*) > 1
