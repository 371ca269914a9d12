SELECT row_number() OVER (ORDER BY total_cases_per_100k DESC NULLS LAST, state_code) AS position, *,
    total_cases_per_100k + total_deaths_per_100k + pct_fully_vaccinated IS NOT NULL AS is_complete
FROM (
    SELECT state_code,
        round_even(total_cases / s.population * 100000 * 100, 0) / 100 AS total_cases_per_100k,
        round_even(total_deaths / s.population * 100000 * 100, 0) / 100 AS total_deaths_per_100k,
        pct_fully_vaccinated
    FROM ({{peak_totals}})
    LEFT JOIN (FROM stored_states WHERE population > 0) s USING (state_code)
    LEFT JOIN ({{latest_vax_by_state}}) USING (state_code)
    WHERE state_code != 'US'
)
