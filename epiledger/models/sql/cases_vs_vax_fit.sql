WITH points AS (
    SELECT least(fully_vaccinated / population * 100, 100) AS x,
        unnest(['total_cases_per_100k', 'total_deaths_per_100k']) AS outcome,
        unnest([total_cases, total_deaths]) / population * 100000 AS y
    FROM ({{peak_totals}}) JOIN ({{latest_vax_by_state}}) USING (state_code)
    WHERE state_code != 'US' AND population > 0
        AND total_cases + total_deaths + fully_vaccinated IS NOT NULL
)
SELECT outcome, count(x) AS point_count,
    if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
    if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept,
    if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x), NULL) AS correlation
FROM (VALUES ('total_cases_per_100k'), ('total_deaths_per_100k')) outcomes (outcome)
LEFT JOIN points USING (outcome)
GROUP BY outcome
