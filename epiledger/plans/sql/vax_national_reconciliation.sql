SELECT n.report_date, n.doses_administered AS national_doses,
    sum(s.doses_administered) AS location_doses, count(s.state_code) AS location_count,
    count(*) FILTER (s.report_date < n.report_date) AS carried_count,
    national_doses - location_doses AS difference
FROM stored_vax_national n
LEFT JOIN (
    SELECT *,
        lead(report_date, 1, 'infinity'::DATE) OVER (PARTITION BY state_code ORDER BY report_date)
            AS replaced_on
    FROM stored_vax_state
    WHERE state_code != 'US' AND doses_administered IS NOT NULL
) s ON s.report_date <= n.report_date AND n.report_date < s.replaced_on
GROUP BY n.report_date, n.doses_administered
