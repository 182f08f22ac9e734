SELECT c.table_name, c.load_type, c.source_path, c.file_name, c.watermark_column,
       coalesce(n.next_batch_date, c.last_batch_date) AS last_batch_date, c.destination_table, c.is_active
FROM ingest_control c
LEFT JOIN next_batch_per_table n ON n.table_name = c.table_name
