-- Accuracy and support-weighted F1 of stored threat labels against attack_cat.
WITH current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY write_seq DESC) AS rn
    FROM harmful_writes WHERE log_id IS NOT NULL) WHERE rn = 1
), pairs AS (
  SELECT attack_cat AS t, threat_label AS p FROM normal_flows
  UNION ALL SELECT attack_cat, threat_label FROM current
), used AS (SELECT * FROM pairs WHERE t IS NOT NULL AND p IS NOT NULL),
classes AS (
  SELECT c, sum(s) AS support, sum(pr) AS predicted, sum(tp) AS tp FROM (
    SELECT t AS c, 1 AS s, 0 AS pr, CASE WHEN t = p THEN 1 ELSE 0 END AS tp FROM used
    UNION ALL SELECT p, 0, 1, 0 FROM used) GROUP BY c
)
SELECT (SELECT count(*) FROM used) AS rows,
       (SELECT avg(CASE WHEN t = p THEN 1.0 ELSE 0.0 END) FROM used) AS accuracy,
       sum(CASE WHEN support + predicted > 0 THEN support * 2.0 * tp / (support + predicted) ELSE 0 END)
         / (SELECT count(*) FROM used) AS weighted_f1
FROM classes WHERE support > 0
