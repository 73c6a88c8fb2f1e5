-- A least-squares fit of one slope and twelve seasonal levels per series, by regression within seasons.
WITH monthly AS (
    SELECT pct, left(bnf_code, 2) AS chapter, date_diff('month', DATE '2014-03-01', month) AS t,
           sum(actual_cost) AS cost
    FROM prescribing
    WHERE t BETWEEN 0 AND 35
    GROUP BY ALL
), series AS (
    SELECT pct, chapter, count(*) AS months_observed FROM monthly GROUP BY ALL HAVING count(*) >= 24
), centred AS (
    SELECT pct, chapter, months_observed, t, coalesce(cost, 0)::DOUBLE AS y,
           avg(y) OVER season AS mean_y, avg(t) OVER season AS mean_t
    FROM (SELECT *, unnest(range(36)) AS t FROM series) LEFT JOIN monthly USING (pct, chapter, t)
    WINDOW season AS (PARTITION BY pct, chapter, t % 12)
), fitted AS (
    SELECT *, regr_slope(y - mean_y, t - mean_t) OVER (PARTITION BY pct, chapter) AS slope,
           mean_y + (t + 12 - mean_t) * slope AS next_year
    FROM centred
)
SELECT pct, chapter, (DATE '2015-03-01' + to_months(t::INT))::DATE AS month, months_observed,
       if(round(next_year, 8) < 0.005, 0, next_year) AS forecast_cost
FROM fitted
WHERE t >= 24
