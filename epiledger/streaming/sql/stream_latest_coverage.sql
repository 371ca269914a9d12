SELECT state_code, report_date, seq, fully_vaccinated, {{coverage_pct}} AS pct_fully_vaccinated
FROM ({{accepted_vax_state}})
WHERE fully_vaccinated IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY state_code ORDER BY report_date DESC, seq DESC) = 1
