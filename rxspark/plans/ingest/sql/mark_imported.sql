-- The log after all pending files have been marked as imported.
SELECT log_id AS old_log_id, source_id, imported_file, imported_at FROM import_log
UNION ALL
SELECT DISTINCT NULL, source_id, path, TIMESTAMPTZ '2017-08-01 00:00:00+00' FROM ${pending_files}
