-- The folders for which each importer has a log record.
SELECT DISTINCT pattern, split(imported_file, '/')[-2] AS folder
FROM import_log JOIN ${importer_patterns} USING (source_id)
WHERE regexp_matches(imported_file, pattern)
