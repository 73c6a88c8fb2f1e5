-- Each chemical code with its latest name.
SELECT fields[1] AS code, last(fields[2] ORDER BY folder, path, line_no) AS name,
       min(folder) AS first_folder, max(folder) AS last_folder
FROM ${data_lines}
WHERE starts_with(path, '/data/prescribing_metadata/') AND regexp_matches(path, 'T\d+CHEM.*\.CSV')
  AND fields[1] != '' AND fields[2] != ''
GROUP BY ALL
