-- Every national vaccination submission, typed; negatives are kept.
SELECT *, {{readable_columns}}
FROM (
    SELECT seq, received_at, date AS date_text, administered_cum AS doses_administered_raw,
        series_complete_cum AS fully_vaccinated_raw, booster_cum AS boosters_raw
    FROM raw_vax_national
)
