-- Flows whose alert was delivered more than once.
SELECT log_id, count(*) AS deliveries, min(attempted_at) AS first_at, max(attempted_at) AS last_at
FROM alert_attempts
WHERE log_id IS NOT NULL AND lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'sent'
GROUP BY log_id HAVING count(*) >= 2
