WITH coverage AS (
    SELECT state_code, report_date, {{coverage_pct}} AS pct,
        max(if(pct < 70, report_date, NULL)) OVER (PARTITION BY state_code) AS last_below
    FROM stored_vax_state JOIN stored_states USING (state_code)
    WHERE population > 0 AND fully_vaccinated IS NOT NULL
)
SELECT state_code, max(report_date) AS latest_date, last(pct ORDER BY report_date) AS latest_pct,
    min(report_date) FILTER (pct >= 70) AS first_reached,
    min(report_date) FILTER (last_below IS NULL OR report_date > last_below) AS held_since
FROM coverage
GROUP BY state_code
