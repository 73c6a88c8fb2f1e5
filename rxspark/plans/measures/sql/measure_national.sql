-- The national monthly series of every measure.
SELECT measure_id, month, count(*) AS practices,
       sum(numerator)::DOUBLE AS numerator, sum(denominator)::DOUBLE AS denominator,
       100 * sum(numerator)::DOUBLE / nullif(sum(denominator), 0)::DOUBLE AS calc_value
FROM ${practice_fractions}
GROUP BY ALL
