WITH cells AS (
    SELECT state_code, report_date, seq,
        unnest(['total_cases', 'new_cases', 'total_deaths', 'new_deaths']) AS measure,
        unnest([total_cases_raw, new_cases_raw, total_deaths_raw, new_deaths_raw]) AS text,
        unnest([total_cases, new_cases, total_deaths, new_deaths]) AS number,
        unnest([total_cases, total_cases, total_deaths, total_deaths]) AS total
    FROM ({{typed_cases}}) SEMI JOIN locations USING (state_code)
    WHERE report_date IS NOT NULL
), traced AS (
    SELECT *,
        CASE
            WHEN measure LIKE 'total%'
                THEN last_value(if(total >= 0, {'seq': seq, 'value': total}, NULL) IGNORE NULLS)
                    OVER series
            WHEN total >= 0 AND lag(total) OVER series >= 0
                THEN {
                    'seq': lag(seq) OVER series,
                    'value': greatest(total - lag(total) OVER series, 0)
                }
        END AS donor
    FROM cells
    WINDOW series AS (PARTITION BY state_code, measure ORDER BY report_date, seq ROWS 3 PRECEDING)
    QUALIFY seq = max(seq) OVER (PARTITION BY state_code, report_date)
)
SELECT state_code, report_date, measure, seq,
    CASE WHEN text IS NULL THEN 'missing' WHEN number < 0 THEN 'negative' ELSE 'unreadable' END
        AS problem,
    CASE WHEN donor IS NULL THEN 'none' WHEN measure LIKE 'total%' THEN 'filled' ELSE 'imputed' END
        AS repair,
    donor.value AS repaired_value, donor.seq AS donor_seq
FROM traced
WHERE number IS NULL OR number < 0
