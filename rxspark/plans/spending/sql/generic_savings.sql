-- Brands repriced at the national unit price of their generic in the same month.
WITH usable AS (
    SELECT * FROM prescribing WHERE quantity > 0 AND actual_cost > 0 AND regexp_full_match(bnf_code, '[A-Z0-9]{15}')
), prices AS (
    SELECT bnf_code, month, sum(actual_cost)::DOUBLE / sum(quantity)::DOUBLE AS price FROM usable GROUP BY ALL
)
SELECT practice, b.month, count(*) AS brand_rows, sum(actual_cost)::DECIMAL(28, 5) AS brand_cost,
       sum(least(actual_cost::DOUBLE, quantity * price)) AS cost_as_generic
FROM usable b
JOIN prices p ON p.month = b.month AND p.bnf_code = left(b.bnf_code, 9) || 'AA' || repeat(right(b.bnf_code, 2), 2)
WHERE substr(b.bnf_code, 10, 2) != 'AA'
GROUP BY ALL
