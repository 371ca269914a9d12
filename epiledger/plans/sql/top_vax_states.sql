SELECT *, pct_fully_vaccinated >= 70 AS meets_threshold
FROM ({{latest_vax_by_state}})
WHERE position <= 30
