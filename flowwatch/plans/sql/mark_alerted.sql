-- New acknowledgements: flows with a delivered attempt and no acknowledgement yet.
SELECT log_id, min(attempted_at) AS acked_at FROM alert_attempts
WHERE log_id IS NOT NULL AND lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'sent'
  AND log_id NOT IN (SELECT log_id FROM alert_acks WHERE log_id IS NOT NULL)
GROUP BY log_id
