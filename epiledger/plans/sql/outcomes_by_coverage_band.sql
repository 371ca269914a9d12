WITH months AS (
    SELECT state_code, date_trunc('month', report_date)::DATE AS report_month, population,
        sum(new_cases) AS new_cases, sum(new_deaths) AS new_deaths
    FROM stored_cases JOIN stored_states USING (state_code)
    WHERE state_code != 'US' AND population > 0
    GROUP BY ALL
), bands AS (
    SELECT report_month,
        if(
            fully_vaccinated IS NULL, -1, least(10 * floor(fully_vaccinated * 10 / population), 90)
        )::INT AS coverage_band,
        count(*) AS location_count, sum(population)::BIGINT AS population,
        sum(new_cases) AS new_cases, sum(new_deaths) AS new_deaths
    FROM months
    ASOF LEFT JOIN (FROM stored_vax_state WHERE fully_vaccinated IS NOT NULL) v
        ON v.state_code = months.state_code AND v.report_date < report_month
    GROUP BY ALL
)
SELECT *, new_cases / population * 100000 AS cases_per_100k,
    new_deaths / population * 100000 AS deaths_per_100k
FROM bands
