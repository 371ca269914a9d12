SELECT state_code, max(total_cases) AS total_cases, max(total_deaths) AS total_deaths
FROM stored_cases
GROUP BY state_code
