-- The ten check series as parallel arrays, for the five years up to the month loaded last.
WITH window_end AS (
    SELECT * FROM ${last_loaded_month} WHERE anchor IS NOT NULL
), monthly AS (
    SELECT test_name, month, round(sum(actual_cost), 2)::VARCHAR AS cost, sum(items)::VARCHAR AS items,
           sum(quantity)::VARCHAR AS quantity
    FROM ${check_series_rows}, window_end
    WHERE month > anchor - INTERVAL 5 YEAR
    GROUP BY ALL
), packed AS (
    SELECT test_name, list(cost ORDER BY month) AS cost, list(items ORDER BY month) AS items,
           list(quantity ORDER BY month) AS quantity
    FROM monthly
    GROUP BY ALL
)
SELECT test_name, anchor, coalesce(cost, []) AS cost, coalesce(items, []) AS items, coalesce(quantity, []) AS quantity
FROM window_end, ${check_series_scopes} LEFT JOIN packed USING (test_name)
