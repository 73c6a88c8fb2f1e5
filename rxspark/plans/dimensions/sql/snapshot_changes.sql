-- Each organisation snapshot against the one before, as multisets of rows.
WITH snapshots AS (
    SELECT source_id, folder, count(*) AS row_count,
           lag(folder) OVER (PARTITION BY source_id ORDER BY folder) AS previous_folder
    FROM org_records
    GROUP BY source_id, folder
), own AS (
    SELECT source_id, folder, * EXCLUDE (row_id, source_id, folder) FROM org_records
), earlier AS (
    SELECT s.source_id, s.folder, r.* EXCLUDE (row_id, source_id, folder)
    FROM snapshots s JOIN org_records r ON r.source_id = s.source_id AND r.folder = s.previous_folder
), gained AS (
    SELECT source_id, folder, count(*) AS n FROM (FROM own EXCEPT ALL FROM earlier) GROUP BY ALL
), lost AS (
    SELECT source_id, folder, count(*) AS n FROM (FROM earlier EXCEPT ALL FROM own) GROUP BY ALL
)
SELECT snapshots.*, coalesce(gained.n, 0) AS added, coalesce(lost.n, 0) AS removed, added + removed > 0 AS changed
FROM snapshots LEFT JOIN gained USING (source_id, folder) LEFT JOIN lost USING (source_id, folder)
