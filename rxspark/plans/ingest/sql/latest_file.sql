-- The newest file of each source: by path in the landing zone, by upload in the archive.
SELECT store, split(path, '/')[3] AS source_id, path, created_at
FROM stored_files
WHERE store = 'landing' AND regexp_full_match(path, '/data/[^/]+/[^/]+/[^/]+')
QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY path DESC) = 1
UNION ALL
SELECT store, split(path, '/')[2] AS source_id, path, created_at
FROM stored_files
WHERE store = 'archive' AND regexp_matches(path, '^raw/[^/]+/')
QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY created_at DESC, path DESC) = 1
