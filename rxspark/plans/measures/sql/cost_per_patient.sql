-- The monthly cost of each practice per patient and per weighted patient.
SELECT practice, month, actual_cost, patients, weighted_size AS astro_pu,
       actual_cost::DOUBLE / nullif(patients, 0) AS cost_per_patient,
       actual_cost::DOUBLE / nullif(weighted_size, 0)::DOUBLE AS cost_per_astro_pu
FROM (SELECT practice, month, sum(actual_cost)::DECIMAL(28, 5) AS actual_cost FROM prescribing GROUP BY ALL)
LEFT JOIN (SELECT * FROM ${weighted_list_size} WHERE scheme = 'astro_pu') USING (practice, month)
