-- Monthly totals for 14 pairs of a drug level and an organisation level.
SELECT month, code_level, coalesce(left(bnf_code, width), bnf_code) AS code, org_level,
       CASE org_level WHEN 'ccg' THEN pct WHEN 'practice' THEN practice ELSE '' END AS org,
       count(*) AS row_count, sum(items)::BIGINT AS items, sum(actual_cost)::DECIMAL(28, 5) AS actual_cost,
       sum(quantity)::BIGINT AS quantity
FROM prescribing,
     (VALUES ('all', 0), ('chapter', 2), ('section', 4), ('chemical', 9), ('presentation', NULL)) c(code_level, width),
     (VALUES ('all'), ('ccg'), ('practice')) o(org_level)
WHERE NOT (code_level = 'presentation' AND org_level = 'practice')
GROUP BY ALL
