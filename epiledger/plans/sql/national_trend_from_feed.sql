SELECT report_date, sum(new_cases) AS new_cases, avg(new_cases_7d_avg) AS new_cases_7d_avg
FROM ({{clean_cases}})
GROUP BY report_date
