-- The expected months that each series lacks.
WITH present AS (
    SELECT 'all' AS org_type, 'all' AS org, month FROM prescribing
    UNION SELECT 'ccg', pct, month FROM prescribing
    UNION SELECT 'practice', practice, month FROM prescribing
), expected AS (
    SELECT org_type, org, month::DATE AS month
    FROM (SELECT DISTINCT org_type, org FROM present),
         generate_series(DATE '2012-03-01', DATE '2017-02-01', INTERVAL 1 MONTH) s(month)
    WHERE org_type != 'ccg' OR month >= DATE '2013-04-01'
)
SELECT org_type, org, count(*) AS expected_months, count(present.month) AS present_months,
       coalesce(list(expected.month ORDER BY expected.month) FILTER (present.month IS NULL), []) AS missing,
       count(present.month) = count(*) AS complete
FROM expected LEFT JOIN present USING (org_type, org, month)
GROUP BY ALL
HAVING count(present.month) > 0
