SELECT c.table_name, c.load_type, g.folder_glob, c.file_name, c.destination_table
FROM ingest_control c, backfill_globs g
WHERE c.is_active = 1 AND c.load_type = 'daily'
UNION ALL
SELECT table_name, load_type, source_path AS folder_glob, file_name, destination_table
FROM ingest_control
WHERE is_active = 1 AND load_type = 'reference'
