-- Practice codes joined by chains of a shared name and postcode.
WITH RECURSIVE records AS (
    SELECT code, folder, row_id, nullif(regexp_replace(lower(trim(name, ' ')), ' +', ' ', 'g'), '') AS name_key,
           nullif(upper(replace(postcode, ' ', '')), '') AS postcode_key
    FROM org_records
    WHERE source_id IN ('practice_details', 'prescribing_metadata') AND code IS NOT NULL
), identities AS (
    SELECT DISTINCT code, name_key, postcode_key FROM records
), links AS (
    SELECT DISTINCT a.code, b.code AS other FROM identities a JOIN identities b USING (name_key, postcode_key)
), reach(code, other) AS (
    SELECT code, code FROM identities
    UNION
    SELECT reach.code, links.other FROM reach JOIN links ON links.code = reach.other
), members AS (
    SELECT code, min(other) AS lineage, count(*) AS codes FROM reach GROUP BY code
)
SELECT code AS practice, lineage, codes, current_code
FROM members
JOIN (
    SELECT lineage, last(code ORDER BY folder, row_id) AS current_code
    FROM members JOIN records USING (code)
    GROUP BY ALL
) USING (lineage)
