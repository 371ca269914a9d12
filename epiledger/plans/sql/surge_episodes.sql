WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY state_code ORDER BY report_date DESC) AS from_end
    FROM ({{weekly_cases}})
), high AS (
    SELECT *, from_end - row_number() OVER (PARTITION BY state_code ORDER BY from_end) AS episode
    FROM numbered
    WHERE cases_7d * 1000 >= population
)
SELECT state_code, min(report_date) AS start_date, max(report_date) AS end_date,
    count(*) AS report_count, sum(coalesce(new_cases, 0)) AS episode_cases,
    max(cases_7d / population * 100000) AS peak_per_100k,
    first(report_date ORDER BY cases_7d DESC, report_date) AS peak_date, episode = 0 AS is_ongoing
FROM high
GROUP BY state_code, episode
