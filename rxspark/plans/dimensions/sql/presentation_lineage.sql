-- Drug codes joined by chains of a shared name.
WITH RECURSIVE identities AS (
    SELECT DISTINCT bnf_code AS code, nullif(lower(trim(bnf_name, ' ')), '') AS name_key FROM prescribing
), links AS (
    SELECT DISTINCT a.code, b.code AS other FROM identities a JOIN identities b USING (name_key)
), reach(code, other) AS (
    SELECT code, code FROM identities
    UNION
    SELECT reach.code, links.other FROM reach JOIN links ON links.code = reach.other
), totals AS (
    SELECT bnf_code, min(month) AS first_month, max(month) AS last_month, sum(actual_cost) AS cost
    FROM prescribing
    GROUP BY ALL
)
SELECT own.bnf_code, min(other) AS lineage, count(*) AS codes, own.first_month, own.last_month,
       sum(linked.cost)::DECIMAL(28, 5) AS lineage_cost
FROM reach JOIN totals own ON own.bnf_code = code JOIN totals linked ON linked.bnf_code = other
GROUP BY ALL
