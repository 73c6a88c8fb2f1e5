-- The percentile of every practice on each measure and month.
SELECT measure_id, month, practice, calc_value, count(*) OVER peer_group AS peers,
       100 * percent_rank() OVER (peer_group ORDER BY round(calc_value, 9)) AS percentile
FROM ${measure_values}
WHERE calc_value IS NOT NULL
WINDOW peer_group AS (PARTITION BY measure_id, month)
