WITH national AS (
    SELECT report_date,
        last_value(if(COLUMNS('(ed|ers)$') >= 0, COLUMNS('(ed|ers)$'), NULL) IGNORE NULLS)
            OVER (ORDER BY report_date, seq ROWS 7 PRECEDING)
    FROM ({{typed_vax_national}})
    WHERE report_date IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY report_date)
)
{{daily_doses}}
