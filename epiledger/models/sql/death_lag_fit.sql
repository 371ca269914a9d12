WITH lags AS (
    SELECT d.state_code, (d.report_date - c.report_date)::INT AS lag_days, count(*) AS pair_count,
        sum(c.new_cases * d.new_deaths) AS xy, sum(c.new_cases * c.new_cases) AS xx,
        sum(d.new_deaths * d.new_deaths) AS yy
    FROM stored_cases d
    JOIN stored_cases c
        ON c.state_code = d.state_code
        AND c.report_date BETWEEN d.report_date - 28 AND d.report_date
    WHERE c.new_cases IS NOT NULL AND d.new_deaths IS NOT NULL
    GROUP BY ALL
)
SELECT DISTINCT ON (state_code) *
FROM (
    SELECT state_code, lag_days, pair_count, xy / sqrt(xx * yy) AS fit_score,
        xy / xx AS deaths_per_case
    FROM lags
    WHERE pair_count >= 30 AND xx > 0 AND yy > 0
    QUALIFY max(fit_score) OVER (PARTITION BY state_code) - fit_score <= 1e-12
)
ORDER BY state_code, lag_days
