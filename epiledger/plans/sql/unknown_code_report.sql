SELECT codes.*, locations.state_code AS suggested_code
FROM (
    SELECT state_code AS code_text,
        count(*) FILTER (feed = 'cases') AS case_rows,
        count(*) FILTER (feed = 'vax_state') AS vax_rows,
        min(report_date) AS first_date, max(report_date) AS last_date
    FROM ({{screened_submissions}})
    WHERE rejection = 'unknown_code'
    GROUP BY state_code
) codes
LEFT JOIN locations ON locations.state_code
    = translate(trim(code_text, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
