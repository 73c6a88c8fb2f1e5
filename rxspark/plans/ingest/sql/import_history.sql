-- The log records of each importer, numbered in the order of their import.
SELECT source_id, pattern, log_id, imported_file, imported_at,
       row_number() OVER (PARTITION BY pattern ORDER BY imported_at, log_id) AS position
FROM import_log JOIN ${importer_patterns} USING (source_id)
WHERE regexp_matches(imported_file, pattern) AND source_id NOT IN ${faulty_sources}
