-- The value of every measure, CCG and month.
SELECT measure_id, pct, month,
       sum(numerator)::DOUBLE AS numerator, sum(denominator)::DOUBLE AS denominator,
       100 * sum(numerator)::DOUBLE / nullif(sum(denominator), 0)::DOUBLE AS calc_value
FROM ${measure_contributions}
WHERE pct IS NOT NULL
GROUP BY ALL
HAVING bool_or(decisive)
