-- Each delivery with its rows and what a run of the importers does with it.
WITH importers AS ${importer_patterns}, table_rows AS (
    SELECT 'bnf_codes' AS source_id, folder FROM bnf_codes
    UNION ALL SELECT 'patient_list_weightings', folder FROM list_weights
    UNION ALL SELECT 'adqs', folder FROM adqs
    UNION ALL SELECT 'nhs_postcode_file', folder FROM postcodes
    UNION ALL SELECT 'patient_list_size', folder FROM list_sizes
    UNION ALL SELECT source_id, folder FROM org_records
), delivered AS (
    SELECT source_id, pattern, folder FROM table_rows JOIN importers USING (source_id) WHERE pattern NOT LIKE '%CHEM%'
    UNION ALL
    SELECT source_id, pattern, folder
    FROM ${data_lines} JOIN importers ON starts_with(path, '/data/' || source_id || '/')
    WHERE (pattern LIKE '%CHEM%' OR pattern LIKE '%Information.csv') AND regexp_matches(path, pattern)
)
SELECT d.*,
       CASE WHEN source_id IN ${faulty_sources} THEN 'log_error'
            WHEN source_id = 'patient_list_size' OR l.pattern IS NULL THEN 'imported'
            ELSE 'skipped' END AS status
FROM (SELECT *, count(*) AS row_count FROM delivered GROUP BY ALL) d
LEFT JOIN ${logged_folders} l USING (pattern, folder)
