SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS rows_in,
    count(*) FILTER (rejection IN ('bad_date', 'null_code')) AS null_keys,
    count(*) FILTER (rejection = 'unknown_code') AS unknown_codes,
    count(*) FILTER (rejection IS NULL) AS accepted,
    count(*) FILTER (rejection IS NULL AND received_at::DATE - report_date > 7) AS late_reports
FROM (
    SELECT *,
        time_bucket(INTERVAL 6 HOUR, received_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM ({{screened_submissions}})
    WHERE feed = 'cases'
)
GROUP BY window_start
