SELECT row_number() OVER (ORDER BY pct_fully_vaccinated DESC NULLS LAST, state_code) AS position, *
FROM (
    SELECT state_code, {{coverage_pct}} AS pct_fully_vaccinated, fully_vaccinated, population
    FROM stored_vax_state JOIN stored_states USING (state_code)
    WHERE report_date = (SELECT max(report_date) FROM stored_vax_state)
)
