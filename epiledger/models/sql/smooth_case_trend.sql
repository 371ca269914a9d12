WITH RECURSIVE steps AS MATERIALIZED (
    SELECT state_code, report_date, new_cases,
        row_number() OVER (PARTITION BY state_code ORDER BY report_date) AS step
    FROM stored_cases
    WHERE new_cases IS NOT NULL
), smoothed AS (
    SELECT *, NULL::DOUBLE AS expected, new_cases AS level, 0::DOUBLE AS trend
    FROM steps WHERE step = 1
    UNION ALL
    SELECT steps.*, level + trend AS prediction,
        0.3 * steps.new_cases + 0.7 * prediction AS next_level,
        0.1 * (next_level - level) + 0.9 * trend
    FROM smoothed JOIN steps
        ON steps.state_code = smoothed.state_code AND steps.step = smoothed.step + 1
)
SELECT * EXCLUDE (step) FROM smoothed
