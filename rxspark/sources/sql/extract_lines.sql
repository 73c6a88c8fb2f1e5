-- Data lines read under the layout of an extract. A value that is missing or unreadable is null.
SELECT *,
       len(fields) = 11 AND sha || pct || practice || bnf_code || bnf_name IS NOT NULL AND items IS NOT NULL
           AND net_cost IS NOT NULL AND actual_cost IS NOT NULL AND quantity IS NOT NULL AND month IS NOT NULL AS valid
FROM (
    SELECT *, nullif(fields[1], '') AS sha, nullif(fields[2], '') AS pct, nullif(fields[3], '') AS practice,
           nullif(fields[4], '') AS bnf_code, nullif(fields[5], '') AS bnf_name,
           try_cast(regexp_extract(fields[6], '^[+-]?\d+$') AS BIGINT) AS items,
           try_cast(regexp_extract(fields[7], '^[+-]?\d+(\.\d+)?$') AS DECIMAL(18, 5)) AS net_cost,
           try_cast(regexp_extract(fields[8], '^[+-]?\d+(\.\d+)?$') AS DECIMAL(18, 5)) AS actual_cost,
           try_cast(regexp_extract(fields[9], '^[+-]?\d+$') AS BIGINT) AS quantity,
           try_strptime(regexp_extract(fields[10], '^\d{6}$'), '%Y%m')::DATE AS month
    FROM ${data_lines}
)
