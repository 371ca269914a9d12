-- Vaccination submissions with a readable date and an allowed code; negatives are null.
SELECT state_code, report_date, seq, received_at, population,
    if(COLUMNS('^(doses|fully|boost)') >= 0, COLUMNS('^(doses|fully|boost)'), NULL)
FROM (SELECT * NOT LIKE '%raw' FROM ({{typed_vax_state}})) JOIN locations USING (state_code)
WHERE report_date IS NOT NULL
