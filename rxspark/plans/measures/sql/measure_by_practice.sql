-- The monthly measures of one practice beside the national values.
SELECT own.*, nation.calc_value AS national_value
FROM ${measure_values} own JOIN ${measure_national} nation USING (measure_id, month)
WHERE practice = 'A81015'
