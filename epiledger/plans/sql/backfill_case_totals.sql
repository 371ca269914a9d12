WITH raw_cases AS (
    SELECT DISTINCT *, NULL::VARCHAR AS new_case, NULL::VARCHAR AS new_death, NULL AS received_at
    FROM raw_case_backfill
), batch AS MATERIALIZED ({{clean_cases}})
SELECT state_code, report_date, total_cases, NULL AS new_cases, total_deaths, NULL AS new_deaths,
    TRUE AS backfilled
FROM batch
UNION ALL BY NAME
SELECT * EXCLUDE (id), FALSE AS backfilled
FROM stored_cases ANTI JOIN batch USING (state_code, report_date)
