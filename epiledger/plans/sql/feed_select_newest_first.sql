SELECT seq, position, position // 50000 * 50000 AS page_offset,
    submission_date, state, tot_cases, new_case, tot_death, new_death
FROM raw_cases JOIN (
    SELECT seq, row_number() OVER (ORDER BY report_date DESC NULLS LAST, seq) - 1 AS position
    FROM ({{typed_cases}})
) USING (seq)
