-- The rows loaded for the month of each landed published extract.
SELECT path, month, coalesce(held, 0) AS loaded_rows
FROM (
    SELECT path, try_strptime(regexp_extract_all(path, 'T(\d{6})PDPI', 1)[-1], '%Y%m')::DATE AS month
    FROM stored_files
    WHERE store = 'landing' AND regexp_matches(path, 'T\d{6}PDPI')
) LEFT JOIN (SELECT month, count(*) AS held FROM prescribing GROUP BY ALL) USING (month)
