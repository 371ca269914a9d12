WITH levels AS (
    SELECT *, list(new_cases) OVER previous AS recent, list_median(recent) AS recent_median
    FROM stored_cases
    WHERE new_cases IS NOT NULL
    WINDOW previous AS (
        PARTITION BY state_code ORDER BY report_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING
    )
)
SELECT state_code, report_date, new_cases, recent_median,
    list_median([abs(cases - recent_median) FOR cases IN recent]) AS recent_mad
FROM levels
WHERE len(recent) = 14 AND new_cases > recent_median + 10 * greatest(recent_mad, 1)
