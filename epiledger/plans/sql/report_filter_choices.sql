SELECT row_number() OVER (ORDER BY state_code) AS position, state_code,
    state_code = if(bool_or(state_code = 'CA') OVER (), 'CA', min(state_code) OVER ())
        AS is_default,
    (SELECT min(report_date) FROM stored_cases) AS min_date,
    (SELECT max(report_date) FROM stored_cases) AS max_date
FROM (SELECT DISTINCT state_code FROM stored_cases)
