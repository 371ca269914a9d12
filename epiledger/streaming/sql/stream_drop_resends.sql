SELECT DISTINCT state_code, report_date, total_cases, new_cases, total_deaths, new_deaths
FROM ({{accepted_cases}})
