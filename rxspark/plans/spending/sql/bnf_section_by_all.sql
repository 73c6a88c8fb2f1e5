-- National monthly spending on one drug section, over the last five years.
SELECT month, sum(items)::BIGINT AS items, round(sum(actual_cost), 2)::VARCHAR AS actual_cost,
       sum(quantity)::BIGINT AS quantity
FROM prescribing
WHERE month > DATE '2012-02-01'
  AND starts_with(bnf_code, '0702')
GROUP BY ALL
ORDER BY ALL
