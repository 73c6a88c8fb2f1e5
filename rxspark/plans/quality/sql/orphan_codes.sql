-- Codes of the prescribing table that no register knows.
WITH unknown AS (
    SELECT 'practice' AS field, practice AS code, month, actual_cost
    FROM prescribing ANTI JOIN org_records o
      ON o.code = practice AND source_id IN ('practice_details', 'prescribing_metadata')
    UNION ALL
    SELECT 'pct', pct, month, actual_cost
    FROM prescribing ANTI JOIN org_records o ON o.code = pct AND source_id = 'ccg_details'
    WHERE month >= DATE '2013-04-01'
    UNION ALL
    SELECT 'bnf_code', bnf_code, month, actual_cost
    FROM prescribing ANTI JOIN bnf_codes ON presentation_code = bnf_code
)
SELECT field, code, count(*) AS row_count, sum(actual_cost)::DECIMAL(28, 5) AS actual_cost,
       min(month) AS first_month, max(month) AS last_month
FROM unknown
GROUP BY ALL
