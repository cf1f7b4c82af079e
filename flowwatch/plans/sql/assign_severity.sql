-- Every threat label seen, with its alert severity.
WITH labels AS (
  SELECT threat_label FROM harmful_writes UNION SELECT threat_label FROM normal_flows
  UNION SELECT attack_cat FROM flow_training
)
SELECT threat_label, CASE threat_label WHEN 'Normal' THEN 'NONE' WHEN 'Fuzzers' THEN 'LOW'
  WHEN 'Exploits' THEN 'HIGH' WHEN 'DoS' THEN 'HIGH' WHEN 'Backdoor' THEN 'HIGH' WHEN 'Shellcode' THEN 'HIGH'
  WHEN 'Worms' THEN 'HIGH' ELSE 'MEDIUM' END AS severity
FROM labels
