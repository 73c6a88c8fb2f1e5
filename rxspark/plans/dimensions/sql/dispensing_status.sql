-- Whether each practice is on the latest dispensing list, by name and postcode.
WITH practices AS ${practice_dimension}, matches AS (
    SELECT practice, gp_count, count(*) OVER (PARTITION BY row_id) AS fitted
    FROM org_records e
    JOIN practices p
      ON regexp_replace(lower(trim(e.name, ' ')), ' +', ' ', 'g') = regexp_replace(lower(p.name), ' +', ' ', 'g')
     AND upper(replace(e.postcode, ' ', '')) = upper(replace(p.postcode, ' ', ''))
    WHERE e.source_id = 'dispensing_practices'
      AND e.folder = (SELECT max(folder) FROM org_records WHERE source_id = 'dispensing_practices')
)
SELECT practice, count(fitted) > 0 AS dispensing, max(gp_count) AS gp_count, coalesce(max(fitted), 0) > 1 AS ambiguous
FROM practices LEFT JOIN matches USING (practice)
GROUP BY ALL
