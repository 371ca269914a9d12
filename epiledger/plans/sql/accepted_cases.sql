-- Case submissions with a readable date and an allowed code; negatives are null.
SELECT state_code, report_date, seq, received_at, population,
    if(COLUMNS('_(cases|deaths)$') >= 0, COLUMNS('_(cases|deaths)$'), NULL)
FROM ({{typed_cases}}) JOIN locations USING (state_code)
WHERE report_date IS NOT NULL
