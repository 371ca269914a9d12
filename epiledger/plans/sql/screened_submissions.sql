-- The submissions of all feeds, each with the reason for which it is rejected, if any.
SELECT *,
    CASE
        WHEN report_date IS NULL THEN 'bad_date'
        WHEN feed = 'vax_national' THEN NULL
        WHEN state_code IS NULL THEN 'null_code'
        WHEN state_code NOT IN (SELECT state_code FROM locations) THEN 'unknown_code'
    END AS rejection
FROM (
    SELECT 'cases' AS feed, * FROM ({{typed_cases}})
    UNION ALL BY NAME SELECT 'vax_state' AS feed, * FROM ({{typed_vax_state}})
    UNION ALL BY NAME SELECT 'vax_national' AS feed, * FROM ({{typed_vax_national}})
)
