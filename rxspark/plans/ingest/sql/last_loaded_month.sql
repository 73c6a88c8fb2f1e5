-- The month of the formatted extract that was logged last; no row if the log is faulty.
SELECT try_strptime(regexp_extract(imported_file, '/(\d{4}_\d{2})/', 1), '%Y_%m')::DATE AS anchor
FROM import_log
WHERE source_id = 'prescribing' AND ends_with(imported_file, '_formatted.CSV') AND source_id NOT IN ${faulty_sources}
ORDER BY imported_at DESC, log_id DESC
LIMIT 1
