SELECT c.table_name, min(m.batch_date) AS next_batch_date
FROM ingest_control c
JOIN batch_manifest m ON m.batch_date > c.last_batch_date
WHERE c.load_type = 'daily' AND c.is_active = 1 AND c.last_batch_date IS NOT NULL
GROUP BY c.table_name
