-- The CCG table after merging the latest file into the earlier ones.
WITH cleaned AS (
    SELECT code AS ccg, nullif(trim(name, ' '), '') AS name, nullif(trim(address, ' '), '') AS address,
           nullif(trim(postcode, ' '), '') AS postcode,
           try_strptime(regexp_extract(open_date, '^\d{8}$'), '%Y%m%d')::DATE AS open_date,
           try_strptime(regexp_extract(close_date, '^\d{8}$'), '%Y%m%d')::DATE AS close_date,
           folder, row_id, folder = max(folder) OVER () AS incoming
    FROM org_records
    WHERE source_id = 'ccg_details' AND code IS NOT NULL
), sides AS (
    SELECT DISTINCT ON (ccg, incoming) * FROM cleaned ORDER BY folder DESC, row_id DESC
)
SELECT ccg, name, address, postcode, open_date, close_date,
       CASE WHEN NOT incoming THEN 'kept'
            WHEN count(*) OVER (PARTITION BY ccg) = 1 THEN 'inserted'
            WHEN count(*) OVER (PARTITION BY ccg, name, address, postcode, open_date, close_date) = 2 THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM sides
QUALIFY row_number() OVER (PARTITION BY ccg ORDER BY incoming DESC) = 1
