-- The coordinates of the current postcode of each practice.
SELECT practice, postcode_key, lon, lat
FROM (SELECT practice, upper(replace(postcode, ' ', '')) AS postcode_key FROM ${practice_dimension})
LEFT JOIN ${postcode_locations} USING (postcode_key)
