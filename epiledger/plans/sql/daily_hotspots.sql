WITH ranked AS (
    SELECT report_date,
        row_number() OVER (PARTITION BY report_date ORDER BY cases_7d_per_100k DESC, state_code)
            AS position,
        state_code, cases_7d, cases_7d_per_100k
    FROM (
        SELECT *, round_even(cases_7d / population * 100000 * 100, 0) / 100 AS cases_7d_per_100k
        FROM ({{weekly_cases}})
        WHERE cases_7d IS NOT NULL
    )
    QUALIFY position <= 15
)
SELECT today.*, yesterday.position AS previous_position
FROM ranked today
LEFT JOIN ranked yesterday
    ON yesterday.state_code = today.state_code AND yesterday.report_date = today.report_date - 1
