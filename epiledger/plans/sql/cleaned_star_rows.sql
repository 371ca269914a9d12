-- All rows that the cleaned feeds offer to the four tables, and whether the load is refused.
WITH cases AS MATERIALIZED ({{clean_cases}}), vaccinations AS MATERIALIZED ({{clean_vax_state}})
SELECT *, EXISTS (FROM vaccinations ANTI JOIN cases USING (state_code)) AS is_refused
FROM (
    SELECT DISTINCT 'dim_state' AS table_name, state_code, NULL::DATE AS report_date, population
    FROM cases
    UNION ALL BY NAME SELECT 'fact_cases' AS table_name, * EXCLUDE (population) FROM cases
    UNION ALL BY NAME
    SELECT 'fact_vax_state' AS table_name, * EXCLUDE (population) FROM vaccinations
    UNION ALL BY NAME SELECT 'fact_vax_national' AS table_name, * FROM ({{clean_vax_national}})
)
