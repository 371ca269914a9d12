SELECT state_code, (isodow(report_date) - 1)::INT AS weekday, count(*) AS report_count,
    report_count / all_reports * 100 AS report_pct, avg(new_cases) AS mean_cases,
    mean_cases / nullif(overall_mean, 0) AS case_factor
FROM stored_cases JOIN (
    SELECT state_code, count(*) AS all_reports, avg(new_cases) AS overall_mean
    FROM stored_cases
    GROUP BY state_code
) USING (state_code)
GROUP BY state_code, weekday, all_reports, overall_mean
