-- Landed files that an importer would take if their suffix were in upper case.
WITH landed AS (
    SELECT path FROM stored_files WHERE store = 'landing'
)
SELECT source_id, pattern, path, proper_path, proper_path IN (FROM landed) AS clashes
FROM (SELECT path, path[:-5] || '.CSV' AS proper_path FROM landed WHERE ends_with(path, '.csv'))
JOIN ${importer_patterns} ON source_id = regexp_extract(path, '^/data/([^/]+)/[^/]+/[^/]+$', 1)
WHERE regexp_matches(proper_path, pattern) AND path NOT IN (SELECT path FROM ${importable_files})
