WITH batch AS MATERIALIZED ({{final_cases}})
SELECT state_code, report_date, b.total_cases, b.new_cases, b.total_deaths, b.new_deaths,
    CASE
        WHEN s.id IS NULL THEN 'inserted'
        WHEN (b.total_cases, b.new_cases, b.total_deaths, b.new_deaths)
            IS DISTINCT FROM (s.total_cases, s.new_cases, s.total_deaths, s.new_deaths)
            THEN 'changed'
        ELSE 'unchanged'
    END AS outcome
FROM batch b LEFT JOIN stored_cases s USING (state_code, report_date)
UNION ALL BY NAME
SELECT * EXCLUDE (id), 'kept' AS outcome
FROM stored_cases ANTI JOIN batch USING (state_code, report_date)
