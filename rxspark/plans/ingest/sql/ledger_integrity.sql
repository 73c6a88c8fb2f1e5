-- The records and the nameless records of each source.
SELECT source_id, count(*) AS records, count(*) FILTER (coalesce(imported_file, '') = '') AS nameless,
       min(log_id) FILTER (coalesce(imported_file, '') = '') AS first_nameless_id, nameless = 0 AS ok
FROM import_log
GROUP BY source_id
