-- The importable files that the archive lacks.
SELECT DISTINCT source_id, path, 'raw/' || path[7:] AS object_name, size_bytes
FROM ${importable_files}
WHERE object_name NOT IN (SELECT path FROM stored_files WHERE store = 'archive')
