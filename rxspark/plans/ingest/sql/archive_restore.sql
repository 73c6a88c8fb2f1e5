-- The most recently archived object of each importer, and whether it has to be downloaded.
SELECT DISTINCT ON (pattern) source_id, pattern, path AS object_name, size_bytes, '/data/' || path[5:] AS local_path,
       '/data/' || path[5:] NOT IN (SELECT path FROM stored_files WHERE store = 'landing') AS needed
FROM stored_files JOIN ${importer_patterns} ON starts_with(path, 'raw/' || source_id || '/')
WHERE store = 'archive' AND regexp_matches(path, pattern)
ORDER BY created_at DESC, path DESC
