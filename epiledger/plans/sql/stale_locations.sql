SELECT state_code, locations.state_code IS NOT NULL AS is_allowed, last_case_date, last_vax_date,
    (max(last_case_date) OVER () - last_case_date)::INT AS case_days_behind,
    (max(last_vax_date) OVER () - last_vax_date)::INT AS vax_days_behind,
    CASE
        WHEN last_case_date IS NULL AND last_vax_date IS NULL THEN 'never'
        WHEN last_case_date IS NULL OR last_vax_date IS NULL THEN 'partial'
        WHEN case_days_behind > 7 OR vax_days_behind > 7 THEN 'stale'
        ELSE 'current'
    END AS status
FROM locations
FULL JOIN (SELECT state_code, max(report_date) AS last_case_date FROM stored_cases GROUP BY ALL)
    USING (state_code)
FULL JOIN (SELECT state_code, max(report_date) AS last_vax_date FROM stored_vax_state GROUP BY ALL)
    USING (state_code)
