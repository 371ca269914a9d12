WITH old_rows AS MATERIALIZED (
    WITH raw_cases AS (FROM raw_cases WHERE received_at < '2022-06-01')
    FROM ({{clean_cases}})
), differing AS (FROM ({{clean_cases}}) EXCEPT FROM old_rows)
SELECT state_code, report_date, if(old_rows.state_code IS NULL, 'inserted', 'changed') AS outcome,
    differing.* EXCLUDE (state_code, report_date)
FROM differing LEFT JOIN old_rows USING (state_code, report_date)
