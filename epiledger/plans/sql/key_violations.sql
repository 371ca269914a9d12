SELECT feed, state_code, report_date,
    if(rejection IN ('bad_date', 'null_code'), 'null_key', 'repeated_key') AS violation,
    count(*) AS row_count, min(seq) AS first_seq, max(seq) AS last_seq
FROM ({{screened_submissions}})
GROUP BY feed, state_code, report_date, violation
HAVING violation = 'null_key' OR row_count > 1
