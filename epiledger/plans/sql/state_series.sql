SELECT report_date, new_cases, new_cases_7d_avg, new_deaths, new_deaths_7d_avg
FROM ({{averaged_cases}})
WHERE state_code = 'CA' AND report_date BETWEEN '2021-03-15' AND '2021-09-15'
