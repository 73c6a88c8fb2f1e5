-- The most recent record of each importer.
SELECT DISTINCT ON (pattern) source_id, pattern, imported_file, imported_at,
       try_strptime(regexp_extract(imported_file, '/(\d{4}_\d{2})/', 1), '%Y_%m')::DATE AS month
FROM ${import_history}
ORDER BY position DESC
