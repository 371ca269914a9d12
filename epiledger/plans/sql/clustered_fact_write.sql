SELECT table_name, date_trunc('month', report_date)::DATE AS report_month,
    count(*) AS row_count, count(DISTINCT state_code) AS code_count,
    min(report_date) AS first_date, max(report_date) AS last_date, sum(measure) AS control_sum
FROM (
    SELECT 'fact_cases' AS table_name, state_code, report_date, new_cases AS measure
    FROM stored_cases
    UNION ALL
    SELECT 'fact_vax_state', state_code, report_date, doses_administered FROM stored_vax_state
)
GROUP BY ALL
