-- The content of the JSON document of each practice, a row per measure.
SELECT practice, measure_id AS id, (row_number() OVER (PARTITION BY practice ORDER BY measure_id))::INT AS position,
       list({'date': month::VARCHAR, 'numerator': numerator, 'denominator': denominator} ORDER BY month) AS data
FROM ${measure_values}
GROUP BY practice, measure_id
