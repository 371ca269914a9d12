SELECT 'raw_cases' AS batch_name, seq, submission_date AS report_date, state AS state_code,
    tot_cases AS total_cases, new_case AS new_cases, tot_death AS total_deaths,
    new_death AS new_deaths, received_at, NULL AS footnote
FROM raw_cases
UNION ALL
SELECT 'raw_case_backfill', seq, submission_date, state, tot_cases, NULL, tot_death, NULL, NULL,
    footnote
FROM raw_case_backfill
