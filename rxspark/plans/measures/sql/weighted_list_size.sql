-- The weighted population of each practice per month and scheme.
WITH weights AS (
    SELECT * FROM list_weights WHERE folder = (SELECT max(folder) FROM list_weights)
), weighted AS (
    SELECT l.*, s.scheme, (
        SELECT weight FROM weights w
        WHERE w.scheme = s.scheme AND w.sex = l.sex AND l.age_from BETWEEN w.age_from AND coalesce(w.age_to, 999)
        ORDER BY row_id DESC LIMIT 1
    ) AS weight
    FROM ${list_sizes_monthly} l, (SELECT DISTINCT scheme FROM weights) s
)
SELECT practice, month, scheme, pct, coalesce(sum(patients), 0)::BIGINT AS patients,
       coalesce(sum(patients * weight), 0)::DECIMAL(28, 2) AS weighted_size
FROM weighted
GROUP BY ALL
