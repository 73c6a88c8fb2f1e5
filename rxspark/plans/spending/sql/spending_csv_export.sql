-- The series of every CCG and practice for the exported drugs, as text.
WITH chosen AS (
    SELECT * FROM prescribing WHERE month > DATE '2012-02-01' AND regexp_matches(bnf_code, '^(0212|0407010F0|0501)')
)
SELECT org_type, org, month::VARCHAR AS date, sum(items)::VARCHAR AS items,
       round(sum(actual_cost), 2)::VARCHAR AS actual_cost, sum(quantity)::VARCHAR AS quantity
FROM (SELECT 'ccg' AS org_type, pct AS org, * FROM chosen UNION ALL SELECT 'practice', practice, * FROM chosen)
GROUP BY ALL
