-- Quantities in daily doses by month, CCG and section.
SELECT month, pct, left(bnf_code, 4) AS section, sum(quantity)::BIGINT AS quantity,
       coalesce(sum(quantity * adq_per_quantity), 0)::DECIMAL(38, 5) AS daily_doses,
       sum(if(adq_per_quantity IS NULL, quantity, 0))::BIGINT AS unmatched_quantity
FROM prescribing
LEFT JOIN (SELECT DISTINCT ON (bnf_code) * FROM adqs ORDER BY folder DESC, row_id DESC) USING (bnf_code)
GROUP BY ALL
