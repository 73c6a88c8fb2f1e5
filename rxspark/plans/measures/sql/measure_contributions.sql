-- What each prescribing row and each weighted list adds to each measure. A row that is not
-- `decisive` adds to a measure value but does not bring one into being.
WITH matched AS (
    SELECT measure_id, scheme, practice, pct, month,
           CASE metric WHEN 'items' THEN items WHEN 'quantity' THEN quantity ELSE actual_cost END AS amount,
           coalesce(len(list_filter(numerator_prefixes, lambda p: starts_with(bnf_code, p))), 0) > 0 AS above,
           coalesce(len(list_filter(denominator_prefixes, lambda p: starts_with(bnf_code, p))), 0) > 0 AS below
    FROM prescribing, measure_defs
)
SELECT measure_id, practice, pct, month, if(above, amount, 0)::DECIMAL(28, 5) AS numerator,
       if(below AND scheme IS NULL, amount, 0)::DECIMAL(28, 5) AS denominator, scheme IS NULL AS decisive
FROM matched
WHERE above OR below
UNION ALL
SELECT measure_id, practice, pct, month, 0, weighted_size, true
FROM ${weighted_list_size} JOIN measure_defs USING (scheme)
