-- Class code as text and class name, from frequency codes of attack_cat on the training split.
WITH counts AS (
  SELECT attack_cat AS value, count(*) AS n FROM flow_training
  WHERE (id IS NULL OR id % 5 <> 0) AND attack_cat IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, value) - 1 AS VARCHAR) AS class_key, value AS class_name FROM counts
