-- Monthly cost by practice and chapter, with trailing totals and the change on the year.
WITH monthly AS (
    SELECT practice, left(bnf_code, 2) AS chapter, month, sum(actual_cost)::DECIMAL(28, 5) AS actual_cost
    FROM prescribing
    GROUP BY ALL
), spans AS (
    SELECT *,
           (sum(actual_cost) OVER (series RANGE 11 PRECEDING))::DECIMAL(28, 5) AS cost_12m,
           (sum(actual_cost) OVER (series RANGE 59 PRECEDING))::DECIMAL(28, 5) AS cost_60m,
           max(actual_cost) OVER (series RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING) AS year_ago_cost
    FROM monthly
    WINDOW series AS (PARTITION BY practice, chapter ORDER BY year(month) * 12 + month(month))
)
SELECT *, 100 * (actual_cost - year_ago_cost)::DOUBLE / nullif(year_ago_cost, 0)::DOUBLE AS change_percent
FROM spans
