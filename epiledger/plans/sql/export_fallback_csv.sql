WITH texts AS (
    SELECT feed, nullif(state_code, '') AS code, report_date || 'T00:00:00.000' AS day,
        trunc(COLUMNS(* EXCLUDE (feed, id, state_code, report_date)))::HUGEINT::VARCHAR
    FROM (
        SELECT 'cases' AS feed, * FROM stored_cases
        UNION ALL BY NAME SELECT 'vax_state' AS feed, * FROM stored_vax_state
        UNION ALL BY NAME SELECT 'vax_national' AS feed, * FROM stored_vax_national
    )
)
SELECT feed,
    if(feed = 'cases', day, NULL) AS submission_date, if(feed = 'cases', code, NULL) AS state,
    total_cases AS tot_cases, new_cases AS new_case,
    total_deaths AS tot_death, new_deaths AS new_death,
    if(feed = 'cases', NULL, day) AS date, if(feed = 'cases', NULL, code) AS location,
    doses_administered AS administered_cum, fully_vaccinated AS series_complete_cum,
    boosters AS booster_cum, doses_janssen AS administered_janssen,
    doses_moderna AS administered_moderna, doses_pfizer AS administered_pfizer
FROM texts
