-- Each flow labelled as a high-severity attack, with the point at which its alert was lost, if any.
WITH current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY write_seq DESC) AS rn
    FROM harmful_writes WHERE log_id IS NOT NULL) WHERE rn = 1
), seen AS (
  SELECT log_id, attack_cat, ingestion_time FROM current
  UNION ALL SELECT log_id, attack_cat, ingestion_time FROM normal_flows WHERE log_id IS NOT NULL
), flows AS (
  SELECT log_id, min(attack_cat) FILTER (attack_cat IN ('Exploits', 'DoS', 'Backdoor', 'Shellcode', 'Worms')) AS attack_cat,
         min(ingestion_time) AS first_stored
  FROM seen GROUP BY log_id
), tries AS (
  SELECT log_id, count(DISTINCT attempt_id) AS attempts,
         coalesce(bool_or(lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'sent'), false) AS went_out
  FROM alert_attempts WHERE log_id IS NOT NULL GROUP BY log_id
)
SELECT f.log_id, f.attack_cat, c.threat_label,
       CASE WHEN f.log_id IN (SELECT log_id FROM alert_acks WHERE log_id IS NOT NULL) OR t.went_out OR c.alerted THEN 'alerted'
            WHEN c.severity = 'HIGH' AND t.attempts > 0 THEN 'undelivered'
            WHEN c.severity = 'HIGH' THEN 'unsent'
            WHEN c.log_id IS NOT NULL THEN 'underrated'
            ELSE 'taken_for_normal' END AS outcome,
       f.first_stored, coalesce(t.attempts, 0) AS attempts
FROM flows f LEFT JOIN current c USING (log_id) LEFT JOIN tries t USING (log_id)
WHERE f.attack_cat IS NOT NULL
