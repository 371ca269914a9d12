SELECT report_date, count(*) AS location_count, sum(new_cases) AS new_cases,
    sum(mean_cases) AS new_cases_7d_avg,
    coalesce(sum(population) FILTER (population > 0 AND mean_cases IS NOT NULL), 0)::BIGINT
        AS covered_population,
    sum(mean_cases) FILTER (population > 0) / covered_population * 100000 AS avg_per_100k
FROM (
    SELECT *,
        avg(new_cases) OVER (PARTITION BY state_code ORDER BY report_date ROWS 6 PRECEDING)
            AS mean_cases
    FROM stored_cases
    WHERE state_code != 'US'
) LEFT JOIN stored_states USING (state_code)
GROUP BY report_date
