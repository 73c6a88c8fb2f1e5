-- The ten costliest chemicals of each CCG and financial year.
WITH totals AS (
    SELECT pct, (year(month) - (month(month) < 4)::INT)::INT AS financial_year, left(bnf_code, 9) AS chemical_code,
           sum(items)::BIGINT AS items, sum(actual_cost)::DECIMAL(28, 5) AS actual_cost
    FROM prescribing
    GROUP BY ALL
), chemicals AS (
    SELECT DISTINCT ON (chemical_code) chemical_code, chemical FROM bnf_codes ORDER BY folder DESC, row_id DESC
)
SELECT pct, financial_year, (row_number() OVER (ccg_year ORDER BY actual_cost DESC, chemical_code))::INT AS position,
       chemical_code, chemical, items, actual_cost,
       100 * actual_cost::DOUBLE / nullif(sum(actual_cost) OVER ccg_year, 0)::DOUBLE AS cost_percent
FROM totals LEFT JOIN chemicals USING (chemical_code)
WINDOW ccg_year AS (PARTITION BY pct, financial_year)
QUALIFY position <= 10
