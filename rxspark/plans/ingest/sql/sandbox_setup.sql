-- What a new sandbox holds. The inner `prescribing` is only what it has loaded.
WITH chosen AS MATERIALIZED (
    SELECT pattern, split(object_name, '/')[-2] AS folder
    FROM ${importer_patterns} LEFT JOIN ${archive_restore} USING (pattern)
    WHERE pattern NOT LIKE '%kml' AND pattern NOT LIKE '%formatted.CSV'
), restored AS MATERIALIZED (
    SELECT * FROM ${extract_lines} JOIN chosen USING (folder)
    WHERE pattern LIKE '%Information.csv' AND starts_with(path, '/data/prescribing/') AND regexp_matches(path, pattern)
), summaries AS (
    WITH prescribing AS (SELECT * FROM restored WHERE valid)
    SELECT * FROM ${summary_tables}
), pairs AS (
    SELECT * FROM unnest(['all', 'chapter', 'section', 'chemical', 'presentation']) c(code_level),
                  unnest(['all', 'ccg', 'practice']) o(org_level)
    WHERE NOT (code_level = 'presentation' AND org_level = 'practice')
)
SELECT 'delivery' AS kind, pattern AS name, folder, coalesce(row_count, 0) AS row_count,
       NULL::DECIMAL(28, 5) AS actual_cost
FROM chosen LEFT JOIN ${run_importers} USING (pattern, folder)
UNION ALL
SELECT 'fact', 'loaded', NULL, count(*), coalesce(sum(actual_cost), 0)::DECIMAL(28, 5) FROM restored WHERE valid
UNION ALL
SELECT 'fact', 'invalid', NULL, count(*), NULL FROM restored WHERE NOT valid
UNION ALL
SELECT 'summary', code_level || '/' || org_level, NULL, count(month), coalesce(sum(actual_cost), 0)::DECIMAL(28, 5)
FROM pairs LEFT JOIN summaries USING (code_level, org_level)
GROUP BY code_level, org_level
