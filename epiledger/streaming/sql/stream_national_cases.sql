SELECT report_date, count(*) AS location_count, sum(new_cases) AS new_cases,
    sum(new_deaths) AS new_deaths
FROM ({{final_cases}})
WHERE state_code != 'US'
GROUP BY report_date
