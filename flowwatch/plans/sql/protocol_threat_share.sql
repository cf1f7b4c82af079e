-- Per protocol over both stores: harmful share and the most frequent harmful label.
WITH current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY write_seq DESC) AS rn
    FROM harmful_writes WHERE log_id IS NOT NULL) WHERE rn = 1
), flows AS (
  SELECT proto, threat_label, is_harmful FROM normal_flows
  UNION ALL SELECT proto, threat_label, is_harmful FROM current
), per_label AS (
  SELECT proto AS protocol, threat_label, is_harmful, count(*) AS n FROM flows GROUP BY ALL
), top AS (
  SELECT protocol, threat_label FROM (
    SELECT protocol, threat_label, row_number() OVER (PARTITION BY protocol ORDER BY n DESC, threat_label) AS r
    FROM per_label WHERE is_harmful) WHERE r = 1
)
SELECT p.protocol, CAST(sum(n) AS BIGINT) AS flows, CAST(sum(CASE WHEN is_harmful THEN n ELSE 0 END) AS BIGINT) AS harmful,
       sum(CASE WHEN is_harmful THEN n ELSE 0 END) / sum(n) AS harmful_share,
       (SELECT t.threat_label FROM top t WHERE t.protocol IS NOT DISTINCT FROM p.protocol) AS top_threat
FROM per_label p GROUP BY p.protocol
