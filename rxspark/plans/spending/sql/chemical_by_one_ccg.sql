-- One CCG's monthly spending on one chemical, over the last five years.
SELECT month, sum(items)::BIGINT AS items, round(sum(actual_cost), 2)::VARCHAR AS actual_cost,
       sum(quantity)::BIGINT AS quantity
FROM prescribing
WHERE month > DATE '2012-02-01'
  AND pct = '10Q' AND starts_with(bnf_code, '0212000AA')
GROUP BY ALL
ORDER BY ALL
