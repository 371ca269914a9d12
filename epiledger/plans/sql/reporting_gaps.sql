SELECT state_code, report_date + 1 AS gap_start, lead(report_date) OVER series - 1 AS gap_end,
    (gap_end - gap_start + 1)::INT AS missing_days,
    lead(total_cases) OVER series - total_cases AS total_rise
FROM stored_cases
WINDOW series AS (PARTITION BY state_code ORDER BY report_date)
QUALIFY missing_days > 0
