-- The prescribing rows of each check series, of any age.
SELECT test_name, of_practice, prescribing.*
FROM prescribing JOIN ${check_series_scopes} ON left(bnf_code, 4) = left(ltrim(drugs, '('), 4)
WHERE practice = coalesce(of_practice, practice) AND pct = coalesce(of_ccg, pct) AND regexp_full_match(bnf_code, drugs)
