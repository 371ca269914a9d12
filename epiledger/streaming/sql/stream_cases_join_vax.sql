SELECT state_code, report_date, c.seq IS NOT NULL AS has_cases, v.seq IS NOT NULL AS has_vax,
    new_cases, new_deaths, doses_administered, fully_vaccinated
FROM ({{final_cases}}) c FULL JOIN ({{final_vax_state}}) v USING (state_code, report_date)
