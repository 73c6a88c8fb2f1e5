-- The landed files of each kind for every month.
WITH landed AS (
    SELECT split(path, '/')[-2] AS folder,
           regexp_replace(replace(split(path, '/')[-1], ' ', '+'), 'csv$', 'CSV') AS name
    FROM stored_files
    WHERE store = 'landing' AND regexp_full_match(path, '/data/prescribing(_metadata)?/[^/]+/[^/]+')
), expected AS (
    SELECT month::DATE AS month, unnest(['PDPI+BNFT', 'ADDR+BNFT', 'CHEM+SUBS']) AS kind
    FROM generate_series(DATE '2010-08-01', DATE '2017-02-01', INTERVAL 1 MONTH) s(month)
)
SELECT month, kind, count(name) AS files, count(name) = 0 AS missing
FROM expected
LEFT JOIN landed ON folder = strftime(month, '%Y_%m') AND ends_with(name, strftime(month, 'T%Y%m') || kind || '.CSV')
GROUP BY ALL
