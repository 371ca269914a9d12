WITH known AS (
    SELECT report_date, age_days, state_code,
        bool_or(received_at::DATE <= report_date + age_days) AS is_known,
        last(new_cases ORDER BY seq) FILTER (received_at::DATE <= report_date + age_days)
            AS cases_then,
        last(new_cases ORDER BY seq) AS cases_now
    FROM (SELECT *, unnest([1, 2, 3, 7, 14, 28]) AS age_days FROM ({{accepted_cases}}))
    WHERE state_code != 'US'
    GROUP BY ALL
)
SELECT report_date, age_days, count(*) FILTER (is_known) AS known_locations,
    sum(cases_then) AS known_cases, sum(cases_now) AS final_cases,
    known_cases / nullif(final_cases, 0) AS completeness
FROM known
GROUP BY report_date, age_days
