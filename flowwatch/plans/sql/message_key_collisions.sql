-- Topic keys sent more than once.
SELECT decode(key) AS key, count(*) AS records,
       count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS distinct_values,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM flow_messages WHERE key IS NOT NULL GROUP BY key HAVING count(*) >= 2
