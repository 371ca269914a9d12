SELECT state_code, count(*) AS report_count, count(*) FILTER (delay > 7) AS late_count,
    avg(delay) AS mean_delay, quantile_cont(delay, 0.5) AS median_delay,
    quantile_cont(delay, 0.9) AS p90_delay, max(delay)::INT AS max_delay
FROM (
    SELECT state_code, min(received_at)::DATE - report_date AS delay
    FROM ({{accepted_cases}})
    GROUP BY state_code, report_date
)
GROUP BY state_code
