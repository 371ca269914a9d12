SELECT * EXCLUDE (id, priority)
FROM (
    SELECT * EXCLUDE (is_refused), 1 AS priority FROM ({{cleaned_star_rows}}) WHERE NOT is_refused
    UNION ALL BY NAME SELECT 'dim_state' AS table_name, * FROM stored_states
    UNION ALL BY NAME SELECT 'fact_cases' AS table_name, * FROM stored_cases
    UNION ALL BY NAME SELECT 'fact_vax_state' AS table_name, * FROM stored_vax_state
    UNION ALL BY NAME SELECT 'fact_vax_national' AS table_name, * FROM stored_vax_national
)
QUALIFY row_number()
    OVER (PARTITION BY table_name, state_code, report_date ORDER BY priority NULLS LAST) = 1
