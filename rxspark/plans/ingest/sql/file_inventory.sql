-- Archived monthly files, oldest upload first.
SELECT path, size_bytes, created_at, row_number() OVER (ORDER BY created_at, path) AS position
FROM stored_files
WHERE store = 'archive' AND starts_with(path, 'raw/prescribing') AND ends_with(path, '.CSV')
