-- The newest coordinates of each postcode.
SELECT upper(replace(postcode, ' ', '')) AS postcode_key,
       last(lon ORDER BY folder, row_id) AS lon, last(lat ORDER BY folder, row_id) AS lat
FROM postcodes
WHERE postcode_key != '' AND lon IS NOT NULL AND lat IS NOT NULL
GROUP BY ALL
