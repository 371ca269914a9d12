SELECT state_code, report_date,
    sum(new_cases) OVER series AS running_cases, sum(new_deaths) OVER series AS running_deaths,
    total_cases - running_cases AS cases_gap, total_deaths - running_deaths AS deaths_gap
FROM stored_cases
WINDOW series AS (PARTITION BY state_code ORDER BY report_date)
