SELECT table_name, date_trunc('month', report_date)::DATE AS report_month,
    count(*) AS row_count, count(DISTINCT state_code) AS code_count,
    sum(CASE table_name
        WHEN 'dim_state' THEN population
        WHEN 'fact_cases' THEN new_cases
        WHEN 'fact_vax_state' THEN doses_administered
        ELSE daily_doses
    END) AS control_sum
FROM ({{cleaned_star_rows}})
WHERE NOT is_refused
GROUP BY ALL
