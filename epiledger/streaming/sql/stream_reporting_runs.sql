WITH arrivals AS (
    SELECT state AS state_code, received_at,
        received_at > lag(received_at) OVER (PARTITION BY state ORDER BY received_at)
            + INTERVAL 72 HOUR AS follows_outage
    FROM raw_cases
    WHERE state IN (SELECT state_code FROM locations)
)
SELECT state_code, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
    count(*) AS submissions
FROM (
    SELECT *,
        count(*) FILTER (follows_outage) OVER (PARTITION BY state_code ORDER BY received_at) AS run
    FROM arrivals
)
GROUP BY state_code, run
