-- The generic part of the monthly prescribing of each practice.
SELECT *, 100 * generic_items / nullif(items, 0) AS generic_percent
FROM (
    SELECT practice, month, sum(items)::BIGINT AS items, sum(actual_cost)::DECIMAL(28, 5) AS actual_cost,
           sum(if(generic, items, 0))::BIGINT AS generic_items,
           sum(if(generic, actual_cost, 0))::DECIMAL(28, 5) AS generic_cost
    FROM (SELECT *, regexp_full_match(bnf_code, '[A-Z0-9]{9}AA[A-Z0-9]{4}') AS generic FROM prescribing)
    GROUP BY ALL
)
