-- The detailed extracts in folders for which no formatted file is logged.
SELECT *
FROM (SELECT DISTINCT path, split(path, '/')[-2] AS folder FROM landed_lines)
ANTI JOIN (SELECT folder FROM ${logged_folders} WHERE ends_with(pattern, '_formatted.CSV')) USING (folder)
WHERE starts_with(path, '/data/prescribing/') AND regexp_matches(path, 'Detailed_Prescribing_Information.csv')
