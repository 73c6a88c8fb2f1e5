-- The pending extracts before the first folder with a bad line; none if the log is faulty.
SELECT path, p.folder
FROM ${pending_extracts} p LEFT JOIN ${extract_lines} USING (path)
WHERE 'prescribing' NOT IN ${faulty_sources}
GROUP BY path, p.folder
QUALIFY sum(count(*) FILTER (NOT valid OR strftime(month, '%Y_%m') != p.folder)) OVER (ORDER BY p.folder) = 0
