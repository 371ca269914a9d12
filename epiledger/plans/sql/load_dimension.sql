SELECT state_code,
    if(batch.state_code IS NULL, stored.population, batch.population) AS population,
    stored.population AS old_population,
    CASE
        WHEN batch.state_code IS NULL THEN 'kept'
        WHEN stored.state_code IS NULL THEN 'inserted'
        WHEN batch.population IS DISTINCT FROM stored.population THEN 'changed'
        ELSE 'unchanged'
    END AS outcome
FROM stored_states stored
FULL JOIN (SELECT DISTINCT state_code, population FROM ({{accepted_cases}})) batch
    USING (state_code)
