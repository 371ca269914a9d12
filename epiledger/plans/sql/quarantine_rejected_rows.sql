SELECT feed, seq, coalesce(rejection, 'superseded') AS reason, date_text, state_code AS code_text,
    if(rejection IS NULL, max(seq) OVER (PARTITION BY feed, state_code, report_date), NULL)
        AS winner_seq
FROM ({{screened_submissions}})
QUALIFY winner_seq IS DISTINCT FROM seq
