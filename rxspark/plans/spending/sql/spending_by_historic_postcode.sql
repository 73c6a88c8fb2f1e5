-- Yearly spending by the postcode that each practice had at the time.
WITH addresses AS (
    SELECT DISTINCT ON (code, folder) code, folder, upper(replace(postcode, ' ', '')) AS place
    FROM org_records
    WHERE source_id = 'prescribing_metadata'
    ORDER BY row_id DESC
), yearly AS (
    SELECT year(month)::INT AS year, coalesce(place, '') AS postcode_key, count(DISTINCT practice) AS practices,
           sum(items)::BIGINT AS items, sum(actual_cost)::DECIMAL(28, 5) AS actual_cost
    FROM prescribing ASOF LEFT JOIN addresses ON practice = code AND strftime(month, '%Y_%m') >= folder
    GROUP BY ALL
)
SELECT * FROM yearly LEFT JOIN ${postcode_locations} USING (postcode_key)
