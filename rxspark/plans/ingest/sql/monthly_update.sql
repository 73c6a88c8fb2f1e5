-- The headline figures after an import. The inner `prescribing` hides the table as it was.
WITH updated AS MATERIALIZED ${prescribing_after_import}, window_end AS (
    SELECT coalesce(strptime(max(folder), '%Y_%m')::DATE, ${last_loaded_month}) AS anchor FROM ${loadable_extracts}
)
SELECT * FROM (
    WITH prescribing AS (SELECT * FROM updated)
    SELECT 'summary' AS kind, 'all' AS name, month, sum(actual_cost)::DOUBLE AS value FROM prescribing GROUP BY ALL
    UNION ALL
    SELECT 'measure', measure_id, month, calc_value FROM ${measure_national}
    UNION ALL
    SELECT 'series', test_name, month, round(sum(actual_cost), 2)::DOUBLE
    FROM ${check_series_rows}
    WHERE month > (SELECT anchor - INTERVAL 5 YEAR FROM window_end)
    GROUP BY ALL
)
