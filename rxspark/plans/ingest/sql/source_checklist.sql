-- Where each importer stands in February 2017.
WITH landed AS (
    SELECT pattern, max(try_strptime(regexp_extract(folder, '^\d{4}_\d{2}$'), '%Y_%m'))::DATE AS landed_month
    FROM ${importable_files}
    GROUP BY ALL
), waiting AS (
    SELECT pattern, count(*) AS files FROM ${pending_files} GROUP BY ALL
), schedules(source_id, layer, every, by_hand) AS (VALUES
    ('bnf_codes', 0, 1, true),
    ('ccg_boundaries', 0, NULL, true),
    ('patient_list_weightings', 0, NULL, true),
    ('adqs', 1, 12, true),
    ('ccg_details', 1, 1, false),
    ('practice_details', 2, 1, false),
    ('nhs_postcode_file', 3, 1, false),
    ('prescribing_metadata', 4, 1, false),
    ('prescribing', 5, 1, true),
    ('dispensing_practices', 6, 3, true),
    ('patient_list_size', 6, 3, false)
)
SELECT source_id, pattern, layer, by_hand, landed_month, month AS imported_month,
       if(source_id IN ${faulty_sources}, NULL, coalesce(files, 0)) AS pending_files,
       landed_month IS NULL OR every IS NOT NULL AND date_diff('month', landed_month, DATE '2017-02-01') >= every AS due,
       source_id IN ${faulty_sources} AS log_error
FROM ${importer_patterns}
JOIN schedules USING (source_id)
LEFT JOIN landed USING (pattern)
LEFT JOIN ${last_import} USING (source_id, pattern)
LEFT JOIN waiting USING (pattern)
