-- The prescribing table once the loadable months have replaced their rows.
WITH loadable AS ${loadable_extracts}
SELECT sha, pct, practice, bnf_code, bnf_name, items, net_cost, actual_cost, quantity, month, false AS loaded
FROM prescribing
WHERE strftime(month, '%Y_%m') NOT IN (SELECT folder FROM loadable)
UNION ALL
SELECT sha, pct, practice, bnf_code, bnf_name, items, net_cost, actual_cost, quantity, month, true
FROM ${extract_lines}
WHERE path IN (SELECT path FROM loadable)
