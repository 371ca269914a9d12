-- Every vaccination submission by location, typed; negatives are kept.
SELECT *, {{readable_columns}}
FROM (
    SELECT seq, received_at, date AS date_text, location AS state_code,
        administered_cum AS doses_administered_raw, series_complete_cum AS fully_vaccinated_raw,
        booster_cum AS boosters_raw, administered_janssen AS doses_janssen_raw,
        administered_moderna AS doses_moderna_raw, administered_pfizer AS doses_pfizer_raw
    FROM raw_vax_state
)
