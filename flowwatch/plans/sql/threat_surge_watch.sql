-- Events per hour and label against the median of the 168 hours before, hours without rows counting as 0.
WITH current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY write_seq DESC) AS rn
    FROM harmful_writes WHERE log_id IS NOT NULL) WHERE rn = 1
), flows AS (
  SELECT ingestion_time, proto, threat_label, sbytes, dbytes, dur FROM normal_flows
  UNION ALL SELECT ingestion_time, proto, threat_label, sbytes, dbytes, dur FROM current
), r AS (
  SELECT date_trunc('hour', ingestion_time) AS rollup_hour, proto AS protocol, threat_label,
         count(*) AS total_events, CAST(sum(sbytes) AS BIGINT) AS total_bytes_sent,
         CAST(sum(dbytes) AS BIGINT) AS total_bytes_recv, avg(dur) AS avg_duration
  FROM flows GROUP BY ALL
), t AS (
  SELECT rollup_hour, threat_label, CAST(sum(total_events) AS BIGINT) AS events FROM r WHERE rollup_hour IS NOT NULL AND protocol IS NOT NULL AND threat_label IS NOT NULL
  AND length(protocol) <= 32 AND length(threat_label) <= 32
  GROUP BY ALL
), seen AS (
  SELECT a.rollup_hour, a.threat_label, a.events, coalesce(list(b.events) FILTER (b.events IS NOT NULL), []) AS past
  FROM t a LEFT JOIN t b ON a.threat_label = b.threat_label
    AND b.rollup_hour < a.rollup_hour AND b.rollup_hour >= a.rollup_hour - INTERVAL 168 HOUR
  GROUP BY ALL
), e AS (
  SELECT rollup_hour, threat_label, events,
         CASE WHEN rollup_hour >= (SELECT min(rollup_hour) FROM t) + INTERVAL 168 HOUR
              THEN list_median(list_resize(past, 168, 0)) END AS expected
  FROM seen
)
SELECT *, CASE WHEN expected IS NOT NULL THEN events > 5 * greatest(expected, 1) END AS surge FROM e
