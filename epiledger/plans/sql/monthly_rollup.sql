SELECT *, new_deaths / nullif(new_cases, 0) * 100 AS fatality_pct
FROM (
    SELECT ['state_month', 'state', 'month', 'total'][grouping(state_code, report_month) + 1]
            AS grain,
        state_code, report_month, count(*) AS report_count,
        count(DISTINCT state_code) AS location_count,
        sum(new_cases) AS new_cases, sum(new_deaths) AS new_deaths
    FROM (SELECT *, date_trunc('month', report_date)::DATE AS report_month FROM stored_cases)
    WHERE state_code != 'US'
    GROUP BY CUBE (state_code, report_month)
)
