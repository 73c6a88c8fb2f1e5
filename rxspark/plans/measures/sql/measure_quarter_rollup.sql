-- The value of every measure, practice and calendar quarter.
SELECT measure_id, practice, date_trunc('quarter', month)::DATE AS quarter, count(*) AS months,
       sum(numerator)::DOUBLE AS numerator, sum(denominator)::DOUBLE AS denominator,
       100 * sum(numerator)::DOUBLE / nullif(sum(denominator), 0)::DOUBLE AS calc_value
FROM ${practice_fractions}
GROUP BY ALL
