-- The landed files that each importer takes.
SELECT source_id, pattern, path, split(path, '/')[-2] AS folder, size_bytes
FROM stored_files JOIN ${importer_patterns} ON source_id = regexp_extract(path, '^/data/([^/]+)/[^/]+/[^/]+$', 1)
WHERE store = 'landing' AND regexp_matches(path, pattern)
