-- One practice's monthly spending on five chemicals, over the last five years.
SELECT month, sum(items)::BIGINT AS items, round(sum(actual_cost), 2)::VARCHAR AS actual_cost,
       sum(quantity)::BIGINT AS quantity
FROM prescribing
WHERE month > DATE '2012-02-01'
  AND practice = 'C85020' AND left(bnf_code, 9) IN ('0212000B0', '0212000C0', '0212000M0', '0212000X0', '0212000Y0')
GROUP BY ALL
ORDER BY ALL
