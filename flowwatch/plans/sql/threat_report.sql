-- The printed 24-hour threat report lines.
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
), ok AS (
  SELECT * FROM r WHERE rollup_hour IS NOT NULL AND protocol IS NOT NULL AND threat_label IS NOT NULL
    AND length(protocol) <= 32 AND length(threat_label) <= 32
), per AS (
  SELECT threat_label, CAST(sum(total_events) AS BIGINT) AS events FROM ok
  WHERE rollup_hour >= TIMESTAMPTZ '2026-03-31 00:00:00+00' - INTERVAL 24 HOUR GROUP BY threat_label
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY events DESC, threat_label) AS INTEGER) AS line_no, threat_label, events FROM per
)
SELECT 0 AS line_no, NULL::VARCHAR AS threat_label, NULL::BIGINT AS events, '=== THREAT SUMMARY (last 24h) ===' AS line
UNION ALL
SELECT line_no, threat_label, events, '  ' || threat_label || ': ' || CAST(events AS VARCHAR) || ' events' FROM ranked
UNION ALL
SELECT 1, NULL, NULL, '  No rollup data yet.' WHERE NOT EXISTS (SELECT 1 FROM ranked)
