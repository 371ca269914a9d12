WITH reports AS (
    SELECT *, report_date - lag(report_date) OVER series AS days,
        report_date - min(report_date) OVER series AS history_days
    FROM stored_cases
    WINDOW series AS (PARTITION BY state_code ORDER BY report_date)
), pairs AS (
    SELECT this.state_code, this.report_date, this.history_days, other.new_cases, other.days,
        this.report_date - other.report_date AS age
    FROM reports this
    LEFT JOIN (FROM reports WHERE new_cases IS NOT NULL AND days IS NOT NULL) other
        ON other.state_code = this.state_code
        AND other.report_date BETWEEN this.report_date - 13 AND this.report_date
), weeks AS (
    SELECT state_code, report_date, history_days,
        sum(new_cases) FILTER (age < 7) / sum(days) FILTER (age < 7) AS pace,
        sum(new_cases) FILTER (age >= 7) / sum(days) FILTER (age >= 7) AS pace_week_before,
        sum(days * (age + days / 2)) FILTER (age >= 7) / sum(days) FILTER (age >= 7)
            - sum(days * (age + days / 2)) FILTER (age < 7) / sum(days) FILTER (age < 7) AS apart
    FROM pairs GROUP BY state_code, report_date, history_days
)
SELECT state_code, report_date, pace, pace_week_before,
    CASE WHEN history_days >= 14 AND pace > 0 AND pace_week_before > 0
        THEN ln(pace / pace_week_before) / apart END AS daily_growth,
    ln(2) / nullif(daily_growth, 0) AS doubling_days
FROM weeks
