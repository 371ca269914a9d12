-- The rows of populated locations, each with its cases over the last 7 calendar days.
SELECT *, sum(new_cases) OVER week AS cases_7d
FROM stored_cases JOIN stored_states USING (state_code)
WHERE state_code != 'US' AND population > 0
WINDOW week AS (PARTITION BY state_code ORDER BY report_date RANGE INTERVAL 6 DAY PRECEDING)
