-- The totals of the prescribing table after an import.
SELECT month, practice, count(*) AS row_count, sum(items)::BIGINT AS items, sum(net_cost)::DECIMAL(28, 5) AS net_cost,
       sum(actual_cost)::DECIMAL(28, 5) AS actual_cost, sum(quantity)::BIGINT AS quantity, loaded
FROM ${prescribing_after_import}
GROUP BY ALL
