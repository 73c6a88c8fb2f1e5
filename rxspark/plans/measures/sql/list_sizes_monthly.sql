-- Monthly patient counts by practice, sex and age band.
WITH covered AS (
    SELECT *, (try_strptime(folder, '%Y_%m') - to_months(back))::DATE AS month
    FROM list_sizes, (VALUES (0), (1), (2)) v(back)
    WHERE practice IS NOT NULL AND regexp_full_match(folder, '\d{4}_(0[1-9]|1[0-2])')
), chosen AS (
    SELECT DISTINCT ON (practice, month) * FROM covered ORDER BY folder, row_id DESC
)
SELECT practice, month, split_part(band, '_', 1) AS sex, split_part(band, '_', 2)::INT AS age_from,
       patients::BIGINT AS patients, folder, pct
FROM chosen UNPIVOT INCLUDE NULLS (patients FOR band IN (COLUMNS('male_')))
