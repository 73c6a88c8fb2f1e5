-- A series for every pair of an organisation scope and a drug scope.
WITH recent AS (
    SELECT * FROM prescribing WHERE month > DATE '2012-02-01'
), by_org AS (
    SELECT 'all' AS org_scope, 'all' AS org, * FROM recent
    UNION ALL SELECT 'practice', practice, * FROM recent WHERE practice = 'A81015'
    UNION ALL SELECT 'practices', practice, * FROM recent WHERE practice IN ('A81015', 'C85020', 'L84077')
    UNION ALL SELECT 'ccg', pct, * FROM recent WHERE pct = '10Q'
    UNION ALL SELECT 'ccgs', pct, * FROM recent WHERE pct IN ('10Q', '00U', '00Z')
), by_code AS (
    SELECT 'all' AS code_scope, * FROM by_org
    UNION ALL SELECT 'presentation', * FROM by_org WHERE bnf_code = '0501013B0AAAAAA'
    UNION ALL SELECT 'presentations', * FROM by_org WHERE bnf_code IN ('0501013B0AAAAAA', '0703021Q0BBAAAA')
    UNION ALL SELECT 'chemical', * FROM by_org WHERE left(bnf_code, 9) = '0407010F0'
    UNION ALL SELECT 'chemicals', * FROM by_org
              WHERE left(bnf_code, 9) IN ('0212000B0', '0212000C0', '0212000M0', '0212000X0', '0212000Y0')
    UNION ALL SELECT 'section', * FROM by_org WHERE left(bnf_code, 4) = '0702'
    UNION ALL SELECT 'sections', * FROM by_org WHERE left(bnf_code, 4) IN ('0702', '0304', '0801')
)
SELECT org_scope, code_scope, org, month, sum(items)::BIGINT AS items,
       round(sum(actual_cost), 2)::VARCHAR AS actual_cost, sum(quantity)::BIGINT AS quantity
FROM by_code
GROUP BY ALL
