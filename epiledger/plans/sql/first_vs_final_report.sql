SELECT state_code, report_date, count(*) AS submissions,
    first(new_cases ORDER BY seq) AS first_new_cases,
    last(new_cases ORDER BY seq) AS final_new_cases,
    final_new_cases - first_new_cases AS revision,
    first(received_at ORDER BY seq) AS first_received_at,
    last(received_at ORDER BY seq) AS final_received_at
FROM ({{accepted_cases}})
GROUP BY state_code, report_date
