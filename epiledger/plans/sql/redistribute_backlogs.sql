WITH reports AS (
    SELECT state_code, report_date, new_cases, coalesce(new_cases - recent_median, 0) AS moved_out,
        row_number() OVER (PARTITION BY state_code ORDER BY report_date) AS row_no
    FROM stored_cases LEFT JOIN ({{backlog_spikes}}) USING (state_code, report_date, new_cases)
    WHERE new_cases IS NOT NULL
), shares AS (
    SELECT state_code, row_no - unnest(range(1, 15)) AS row_no, moved_out / 14 AS share
    FROM reports
    WHERE moved_out > 0
)
SELECT state_code, report_date, new_cases, moved_out, coalesce(sum(share), 0) AS moved_in,
    new_cases - moved_out + moved_in AS adjusted_cases
FROM reports LEFT JOIN shares USING (state_code, row_no)
GROUP BY state_code, report_date, new_cases, moved_out
