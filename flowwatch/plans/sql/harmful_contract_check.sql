-- Harmful-store writes breaking the document contract.
SELECT DISTINCT write_seq, log_id, rule FROM (
  SELECT write_seq, log_id, 'null_log_id' AS rule FROM harmful_writes WHERE log_id IS NULL
  UNION ALL
  SELECT write_seq, log_id, 'bad_producer_timestamp' FROM harmful_writes
  WHERE producer_timestamp IS NOT NULL AND NOT regexp_matches(producer_timestamp,
    '^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?$')
  UNION ALL
  SELECT write_seq, log_id, 'not_harmful' FROM harmful_writes WHERE is_harmful IS NOT TRUE
)
