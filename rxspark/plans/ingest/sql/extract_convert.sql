-- The rows of the formatted copies of the detailed extracts that are valid throughout.
SELECT path[:-5] || '_formatted.CSV' AS formatted_path,
       sha, pct, practice, bnf_code, bnf_name, items, net_cost, actual_cost, quantity, month
FROM ${extract_lines}
WHERE starts_with(path, '/data/prescribing/') AND ends_with(path, 'Detailed_Prescribing_Information.csv')
QUALIFY bool_and(valid) OVER (PARTITION BY path)
