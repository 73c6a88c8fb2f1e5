-- The loaded table less the published extracts, by month and practice.
WITH raw AS (
    SELECT strptime(folder, '%Y_%m')::DATE AS month, practice, items, actual_cost, quantity, -1 AS sign
    FROM ${published_rows}
    WHERE regexp_full_match(folder, '\d{4}_(0[1-9]|1[0-2])')
), loaded AS (
    SELECT month, practice, items, actual_cost, quantity, 1 FROM prescribing WHERE month IN (SELECT month FROM raw)
)
SELECT month, practice, count(*) FILTER (sign < 0) AS raw_rows, count(*) FILTER (sign > 0) AS loaded_rows,
       sum(sign * items)::BIGINT AS items_diff, sum(sign * actual_cost)::DECIMAL(28, 5) AS cost_diff,
       sum(sign * quantity)::BIGINT AS quantity_diff,
       raw_rows = loaded_rows AND items_diff = 0 AND cost_diff = 0 AND quantity_diff = 0 AS agrees
FROM (FROM raw UNION ALL FROM loaded)
GROUP BY month, practice
