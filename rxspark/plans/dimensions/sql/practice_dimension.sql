-- The current details of each practice: from the register, or else from the address files.
SELECT code AS practice, nullif(trim(name, ' '), '') AS name, nullif(trim(address, ' '), '') AS address,
       nullif(trim(postcode, ' '), '') AS postcode, nullif(trim(ccg, ' '), '') AS ccg, setting,
       try_strptime(regexp_extract(open_date, '^\d{8}$'), '%Y%m%d')::DATE AS open_date,
       try_strptime(regexp_extract(close_date, '^\d{8}$'), '%Y%m%d')::DATE AS close_date, source_id, folder
FROM org_records
WHERE source_id IN ('practice_details', 'prescribing_metadata') AND code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code ORDER BY source_id = 'practice_details' DESC, folder DESC, row_id DESC) = 1
