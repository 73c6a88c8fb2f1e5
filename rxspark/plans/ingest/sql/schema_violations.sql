-- Every breach of the extract layout.
WITH lines AS (
    SELECT * FROM ${extract_lines} WHERE starts_with(path, '/data/prescribing/')
)
SELECT path, line_no, 'line' AS field, 'field_count' AS problem FROM lines WHERE len(fields) != 11
UNION ALL
SELECT path, line_no,
       ['sha', 'pct', 'practice', 'bnf_code', 'bnf_name', 'items', 'net_cost', 'actual_cost', 'quantity', 'period'][n],
       if(fields[n] = '', 'missing', 'bad_type')
FROM lines, range(1, 11) r(n)
WHERE len(fields) = 11
  AND [sha IS NULL, pct IS NULL, practice IS NULL, bnf_code IS NULL, bnf_name IS NULL,
       items IS NULL, net_cost IS NULL, actual_cost IS NULL, quantity IS NULL, month IS NULL][n]
