-- Rows that equal an earlier row in all but id, by month and practice.
SELECT month, practice, count(*) AS surplus_rows, sum(items)::BIGINT AS surplus_items,
       sum(actual_cost)::DECIMAL(28, 5) AS surplus_cost
FROM (SELECT * EXCLUDE (id) FROM prescribing EXCEPT ALL SELECT DISTINCT * EXCLUDE (id) FROM prescribing)
GROUP BY ALL
