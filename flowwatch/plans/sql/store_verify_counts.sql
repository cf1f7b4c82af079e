-- Distinct harmful documents and normal rows.
SELECT (SELECT count(DISTINCT log_id) FROM harmful_writes) AS harmful_docs,
       (SELECT count(*) FROM normal_flows) AS normal_rows
