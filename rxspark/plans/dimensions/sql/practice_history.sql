-- The versions of the name and address of each practice.
WITH monthly AS (
    SELECT DISTINCT ON (code, folder) code AS practice, try_strptime(folder, '%Y_%m')::DATE AS month,
           nullif(trim(name, ' '), '') AS name, nullif(trim(address, ' '), '') AS address,
           nullif(upper(replace(postcode, ' ', '')), '') AS postcode_key
    FROM org_records
    WHERE source_id = 'prescribing_metadata' AND code IS NOT NULL AND regexp_full_match(folder, '\d{4}_(0[1-9]|1[0-2])')
    ORDER BY row_id DESC
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY practice ORDER BY month)
            - row_number() OVER (PARTITION BY practice, name, address, postcode_key ORDER BY month) AS run
    FROM monthly
)
SELECT practice, min(month) AS valid_from,
       lead(min(month)) OVER (PARTITION BY practice ORDER BY min(month)) AS valid_to,
       max(month) AS last_seen, name, address, postcode_key
FROM runs
GROUP BY practice, name, address, postcode_key, run
