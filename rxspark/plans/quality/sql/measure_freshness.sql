-- How far the last month of each measure is from February 2017.
SELECT measure_id, max(month) AS last_month, date_diff('month', max(month), DATE '2017-02-01')::INT AS months_behind,
       coalesce(max(month) = DATE '2017-02-01', false) AS fresh
FROM measure_defs LEFT JOIN ${practice_fractions} USING (measure_id)
GROUP BY ALL
