WITH paced AS (
    SELECT state_code, report_date, (report_date - lag(report_date) OVER series)::INT
            AS days_covered,
        if(
            days_covered IS NULL,
            NULL,
            greatest(doses_administered - lag(doses_administered) OVER series, 0)
        ) AS new_doses,
        new_doses / days_covered AS daily_doses
    FROM stored_vax_state
    WHERE doses_administered IS NOT NULL
    WINDOW series AS (PARTITION BY state_code ORDER BY report_date)
), weeks AS (
    SELECT state_code, day AS report_date,
        sum(daily_doses) OVER (PARTITION BY state_code ORDER BY day ROWS 6 PRECEDING)
            AS doses_last_7_days
    FROM (SELECT *, report_date - unnest(range(days_covered))::INT AS day FROM paced)
)
SELECT * FROM paced LEFT JOIN weeks USING (state_code, report_date)
