-- The stored cases with their rounded 7-row averages.
SELECT *,
    round_even(avg(new_cases) OVER week * 10, 0) / 10 AS new_cases_7d_avg,
    round_even(avg(new_deaths) OVER week * 10, 0) / 10 AS new_deaths_7d_avg
FROM stored_cases
WINDOW week AS (PARTITION BY state_code ORDER BY report_date ROWS 6 PRECEDING)
