WITH cells AS (
    SELECT state_code, report_date, measure, reported_value
    FROM (FROM stored_cases UNION ALL BY NAME FROM stored_vax_state)
        UNPIVOT (reported_value FOR measure IN (
            total_cases, total_deaths, doses_administered, fully_vaccinated, boosters,
            doses_janssen, doses_moderna, doses_pfizer
        ))
), first_seen AS (
    SELECT state_code, measure, reported_value AS earlier_peak, min(report_date) AS peak_date
    FROM cells GROUP BY ALL
)
SELECT *, earlier_peak - reported_value AS shortfall
FROM (
    SELECT *,
        max(reported_value) OVER (PARTITION BY state_code, measure ORDER BY report_date)
            AS earlier_peak
    FROM cells
) JOIN first_seen USING (state_code, measure, earlier_peak)
WHERE reported_value < earlier_peak
