-- Frequency codes of proto, service and state on the training split, spare code for null.
WITH train AS (SELECT proto, service, state FROM flow_training WHERE id IS NULL OR id % 5 <> 0),
stacked AS (
  SELECT 'proto' AS "column", proto AS value FROM train
  UNION ALL SELECT 'service', service FROM train
  UNION ALL SELECT 'state', state FROM train
),
counts AS (SELECT "column", value, count(*) AS rows FROM stacked GROUP BY ALL)
SELECT "column", value, CAST(row_number() OVER (PARTITION BY "column" ORDER BY rows DESC, value) - 1 AS INTEGER) AS code, rows
FROM counts WHERE value IS NOT NULL
UNION ALL
SELECT c."column", NULL, CAST((SELECT count(*) FROM counts k WHERE k."column" = c."column" AND k.value IS NOT NULL) AS INTEGER),
       coalesce((SELECT rows FROM counts k WHERE k."column" = c."column" AND k.value IS NULL), 0)
FROM (SELECT DISTINCT "column" FROM stacked) c
