-- The valid lines of the published extracts.
SELECT * FROM ${extract_lines} WHERE valid AND regexp_matches(path, 'T\d{6}PDPI')
