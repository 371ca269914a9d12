SELECT *, first_case_at IS NULL OR first_case_at > first_vax_at AS blocks_load
FROM (
    SELECT state_code, count(DISTINCT report_date) AS vax_dates, min(received_at) AS first_vax_at
    FROM ({{accepted_vax_state}}) ANTI JOIN stored_states USING (state_code)
    GROUP BY state_code
) LEFT JOIN (
    SELECT state_code, min(received_at) AS first_case_at
    FROM ({{accepted_cases}})
    GROUP BY state_code
) USING (state_code)
