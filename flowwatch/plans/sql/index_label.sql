-- Frequency codes of attack_cat on the training split, spare code for null.
WITH train AS (SELECT attack_cat FROM flow_training WHERE id IS NULL OR id % 5 <> 0),
counts AS (SELECT attack_cat AS value, count(*) AS rows FROM train WHERE attack_cat IS NOT NULL GROUP BY 1)
SELECT value, CAST(row_number() OVER (ORDER BY rows DESC, value) - 1 AS INTEGER) AS code, rows FROM counts
UNION ALL
SELECT NULL, CAST((SELECT count(*) FROM counts) AS INTEGER), (SELECT count(*) FROM train WHERE attack_cat IS NULL)
