SELECT state_code, report_date, id IS NOT NULL AS is_reported, new_cases,
    last_value(total_cases IGNORE NULLS) OVER (series ROWS 3 PRECEDING) AS total_cases,
    count(new_cases) OVER (series ROWS 6 PRECEDING) AS days_with_value,
    round_even(avg(new_cases) OVER (series ROWS 6 PRECEDING) * 10, 0) / 10 AS new_cases_7d_avg
FROM (
    SELECT state_code,
        unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY))::DATE
            AS report_date
    FROM stored_cases
    GROUP BY state_code
) LEFT JOIN stored_cases USING (state_code, report_date)
WINDOW series AS (PARTITION BY state_code ORDER BY report_date)
