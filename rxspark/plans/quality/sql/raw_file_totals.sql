-- The totals of each published extract, in all and for one section at one practice.
SELECT f.path, scope, count(line_no) AS line_count, coalesce(sum(actual_cost), 0)::DECIMAL(28, 5) AS cost,
       coalesce(sum(items), 0)::BIGINT AS items, coalesce(sum(quantity), 0)::BIGINT AS quantity
FROM (
    SELECT DISTINCT path, unnest(['all', 'selected']) AS scope
    FROM landed_lines
    WHERE regexp_matches(path, 'T\d{6}PDPI')
) f
LEFT JOIN ${published_rows} r
       ON r.path = f.path AND (scope = 'all' OR starts_with(bnf_code, '0304') AND practice = 'A81015')
GROUP BY ALL
