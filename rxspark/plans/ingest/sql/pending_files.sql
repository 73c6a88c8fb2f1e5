-- The landed files whose folder their importer has not imported.
SELECT source_id, pattern, path, folder
FROM ${importable_files} f
WHERE source_id NOT IN ${faulty_sources}
  AND (source_id = 'patient_list_size'
       OR NOT EXISTS (FROM ${logged_folders} l WHERE l.pattern = f.pattern AND l.folder = f.folder))
