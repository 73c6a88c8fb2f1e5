-- The runs of each folder's landed files without a pause of more than an hour.
WITH landed AS (
    SELECT split(path, '/')[3] AS source_id, split(path, '/')[4] AS folder, created_at, size_bytes,
           created_at > lag(created_at) OVER (PARTITION BY source_id, folder ORDER BY created_at) + INTERVAL 1 HOUR
               AS reopens
    FROM stored_files
    WHERE store = 'landing' AND regexp_full_match(path, '/data/[^/]+/[^/]+/[^/]+')
), numbered AS (
    SELECT *, count(*) FILTER (reopens) OVER (PARTITION BY source_id, folder ORDER BY created_at) AS wave FROM landed
)
SELECT source_id, folder, min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS files,
       sum(size_bytes)::BIGINT AS size_bytes, wave > 0 AS reopened,
       (SELECT max(created_at) FROM landed) > max(created_at) + INTERVAL 1 HOUR AS settled
FROM numbered
GROUP BY source_id, folder, wave
