SELECT source_id, feed, position, state_code, {{readable_columns}}
FROM (
    SELECT source_id, feed, position,
        coalesce(state, location) AS state_code, coalesce(submission_date, date) AS date_text,
        tot_cases AS total_cases_raw, new_case AS new_cases_raw,
        tot_death AS total_deaths_raw, new_death AS new_deaths_raw,
        administered_cum AS doses_administered_raw, series_complete_cum AS fully_vaccinated_raw,
        booster_cum AS boosters_raw, administered_janssen AS doses_janssen_raw,
        administered_moderna AS doses_moderna_raw, administered_pfizer AS doses_pfizer_raw
    FROM (SELECT source_id, feed, position, {{raw_fields}} FROM ({{fallback_records}}))
)
