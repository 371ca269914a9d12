-- Every case submission, typed; negatives are kept.
SELECT *, {{readable_columns}}
FROM (
    SELECT seq, received_at, submission_date AS date_text, state AS state_code,
        tot_cases AS total_cases_raw, new_case AS new_cases_raw,
        tot_death AS total_deaths_raw, new_death AS new_deaths_raw
    FROM raw_cases
)
