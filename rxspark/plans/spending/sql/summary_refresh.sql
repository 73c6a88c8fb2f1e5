-- The section summary, built afresh from the table as an import leaves it.
SELECT month, pct, left(bnf_code, 4) AS section, count(*) AS row_count, sum(items)::BIGINT AS items,
       sum(actual_cost)::DECIMAL(28, 5) AS actual_cost, sum(quantity)::BIGINT AS quantity, loaded AS refreshed
FROM ${prescribing_after_import}
GROUP BY ALL
