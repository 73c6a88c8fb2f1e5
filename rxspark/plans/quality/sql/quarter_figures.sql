-- The measures of each practice for July to September 2015, exact and as they would be published.
SELECT measure_id, practice, 100 * above::DOUBLE / nullif(below, 0)::DOUBLE AS value,
       [above, sign(below) * ((abs(below) + 50000) // 100000),
        sign(above * below) * ((200 * (10 ** places)::HUGEINT * abs(above) + abs(below)) // nullif(2 * abs(below), 0))
       ] AS figures
FROM (
    SELECT measure_id, practice, (sum(numerator) * 100000)::HUGEINT AS above,
           (sum(denominator) * 100000)::HUGEINT AS below
    FROM ${practice_fractions}
    WHERE month BETWEEN DATE '2015-07-01' AND DATE '2015-09-01'
    GROUP BY ALL
) JOIN measure_defs USING (measure_id)
