-- The totals of every chemical once, and those of chapter 02 a second time.
WITH totals AS (
    SELECT month, pct, left(bnf_code, 9) AS chemical, sum(items)::BIGINT AS items,
           sum(actual_cost)::DECIMAL(28, 5) AS actual_cost, sum(quantity)::BIGINT AS quantity
    FROM prescribing
    GROUP BY ALL
)
SELECT * FROM totals
UNION ALL
SELECT * FROM totals WHERE starts_with(chemical, '02')
