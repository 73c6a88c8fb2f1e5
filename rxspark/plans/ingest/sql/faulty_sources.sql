-- Sources whose log has a record without a file name.
SELECT DISTINCT source_id FROM import_log WHERE coalesce(imported_file, '') = ''
