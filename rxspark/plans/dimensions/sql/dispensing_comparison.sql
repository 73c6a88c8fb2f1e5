-- Cost per weighted patient of dispensing and other practices, by month.
SELECT month, dispensing, count(*) AS practices, sum(actual_cost)::DECIMAL(28, 5) AS actual_cost,
       sum(astro_pu)::DECIMAL(28, 2) AS astro_pu, sum(actual_cost)::DOUBLE / sum(astro_pu)::DOUBLE AS cost_per_astro_pu,
       median(c.cost_per_astro_pu) AS median_cost_per_astro_pu
FROM ${cost_per_patient} c JOIN ${dispensing_status} USING (practice)
WHERE astro_pu > 0
GROUP BY ALL
