-- Quarterly measures from the table against those from the extracts, which the inner `prescribing` stands for.
SELECT measure_id, practice, l.value AS loaded_value, p.value AS published_value,
       CASE WHEN l.figures IS NULL OR p.figures IS NULL THEN 'missing'
            WHEN l.figures IS NOT DISTINCT FROM p.figures THEN 'match'
            ELSE 'mismatch' END AS status
FROM ${quarter_figures} l
FULL JOIN (WITH prescribing AS MATERIALIZED ${published_rows} SELECT * FROM ${quarter_figures}) p
    USING (measure_id, practice)
