-- The rows of each month against the median of the loaded months up to three away.
WITH counts AS (
    SELECT month, count(*) AS n FROM prescribing GROUP BY ALL
), compared AS (
    SELECT month, coalesce(n, 0) AS row_count,
           (SELECT median(n) FROM counts near WHERE abs(date_diff('month', near.month, calendar.month)) BETWEEN 1 AND 3)
               AS usual_rows
    FROM (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM counts) calendar
    LEFT JOIN counts USING (month)
)
SELECT *,
       CASE WHEN row_count = 0 THEN 'missing'
            WHEN row_count < 0.75 * usual_rows THEN 'low'
            WHEN row_count > 1.25 * usual_rows THEN 'high'
            ELSE 'ok' END AS status
FROM compared
