-- Harmful flows stored under two or more ingestion times.
WITH per AS (
  SELECT log_id, count(DISTINCT write_seq) AS versions, min(ingestion_time) AS first_ingestion,
         max(ingestion_time) AS last_ingestion, bool_or(alerted) AS was_alerted,
         arg_max(alerted, write_seq) AS now_alerted, count(DISTINCT ingestion_time) AS times
  FROM harmful_writes WHERE log_id IS NOT NULL GROUP BY log_id
)
SELECT log_id, versions, first_ingestion, last_ingestion, was_alerted, now_alerted,
       log_id IN (SELECT log_id FROM alert_acks WHERE log_id IS NOT NULL) AS acked
FROM per WHERE times >= 2
