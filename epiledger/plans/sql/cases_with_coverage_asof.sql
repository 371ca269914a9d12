SELECT c.state_code, c.report_date, new_cases, new_deaths, v.report_date AS vax_date,
    fully_vaccinated, {{coverage_pct}} AS pct_fully_vaccinated
FROM stored_cases c
LEFT JOIN stored_states USING (state_code)
LEFT JOIN stored_vax_state v
    ON v.state_code = c.state_code AND fully_vaccinated IS NOT NULL
    AND v.report_date BETWEEN c.report_date - 7 AND c.report_date
QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY v.report_date DESC) = 1
