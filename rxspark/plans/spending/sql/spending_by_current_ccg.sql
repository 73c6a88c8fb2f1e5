-- Monthly spending under the CCG that each practice belongs to today.
WITH register AS (
    SELECT DISTINCT ON (code) code, nullif(trim(ccg, ' '), '') AS member_of
    FROM org_records
    WHERE source_id = 'practice_details'
    ORDER BY folder DESC, row_id DESC
)
SELECT ccg, month, count(DISTINCT practice) AS practices, sum(items)::BIGINT AS items,
       sum(actual_cost)::DECIMAL(28, 5) AS actual_cost,
       sum(if(pct != ccg, actual_cost, 0))::DECIMAL(28, 5) AS moved_cost
FROM (SELECT *, coalesce(member_of, 'unassigned') AS ccg FROM prescribing LEFT JOIN register ON code = practice)
GROUP BY ALL
