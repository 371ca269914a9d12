SELECT state_code, report_date, row_number() OVER versions AS version_no,
    total_cases, new_cases, total_deaths, new_deaths, received_at AS valid_from,
    lead(received_at) OVER versions AS valid_to, lead(seq) OVER versions IS NULL AS is_current
FROM (
    SELECT *, [total_cases, new_cases, total_deaths, new_deaths] AS figures
    FROM ({{accepted_cases}})
    QUALIFY figures
        IS DISTINCT FROM lag(figures) OVER (PARTITION BY state_code, report_date ORDER BY seq)
)
WINDOW versions AS (PARTITION BY state_code, report_date ORDER BY seq)
