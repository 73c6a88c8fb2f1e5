-- The exact numerator and denominator of every measure, practice and month.
SELECT measure_id, practice, month, sum(numerator) AS numerator, sum(denominator) AS denominator
FROM ${measure_contributions}
GROUP BY ALL
HAVING bool_or(decisive)
