-- The value of every measure, practice and month.
SELECT measure_id, practice, month, numerator::DOUBLE AS numerator, denominator::DOUBLE AS denominator,
       100 * numerator::DOUBLE / nullif(denominator, 0)::DOUBLE AS calc_value
FROM ${practice_fractions}
