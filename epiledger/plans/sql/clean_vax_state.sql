SELECT *, {{coverage_pct}} AS pct_fully_vaccinated
FROM (
    SELECT state_code, report_date,
        last_value(COLUMNS('^(doses|fully|boost)') IGNORE NULLS)
            OVER (PARTITION BY state_code ORDER BY report_date, seq ROWS 7 PRECEDING),
        population
    FROM ({{accepted_vax_state}})
    QUALIFY seq = max(seq) OVER (PARTITION BY state_code, report_date)
)
