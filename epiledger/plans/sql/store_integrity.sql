WITH rules AS (
    SELECT table_name, unnest(['null_key', 'repeated_key', 'negative_measure'] || own) AS rule
    FROM (VALUES
        ('fact_cases', ['orphan_code', 'deaths_above_cases']),
        ('fact_vax_state', ['orphan_code', 'vaccinated_above_doses', 'boosters_above_doses']),
        ('fact_vax_national', ['vaccinated_above_doses', 'boosters_above_doses'])
    ) tables (table_name, own)
), facts AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, state_code, report_date) AS copies,
        least(*COLUMNS('^(total|new|doses|fully|boost)')) AS lowest,
        report_date IS NULL OR (state_code IS NULL AND table_name != 'fact_vax_national')
            AS has_null_key
    FROM (
        SELECT 'fact_cases' AS table_name, * FROM stored_cases
        UNION ALL BY NAME SELECT 'fact_vax_state' AS table_name, * FROM stored_vax_state
        UNION ALL BY NAME SELECT 'fact_vax_national' AS table_name, * FROM stored_vax_national
    )
)
SELECT table_name, rule, count(copies) AS checked_rows,
    count(copies) FILTER (CASE rule
        WHEN 'null_key' THEN has_null_key
        WHEN 'repeated_key' THEN copies > 1 AND NOT has_null_key
        WHEN 'orphan_code' THEN (state_code IN (SELECT state_code FROM stored_states)) IS NOT TRUE
        WHEN 'negative_measure' THEN lowest < 0
        WHEN 'deaths_above_cases' THEN total_deaths > total_cases
        WHEN 'vaccinated_above_doses' THEN fully_vaccinated > doses_administered
        WHEN 'boosters_above_doses' THEN boosters > doses_administered
    END) AS violating_rows
FROM rules LEFT JOIN facts USING (table_name)
GROUP BY table_name, rule
