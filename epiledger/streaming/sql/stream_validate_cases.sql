SELECT seq, coalesce(rejection, 'accepted') AS status, state_code, report_date,
    if(COLUMNS('_(cases|deaths)$') >= 0, COLUMNS('_(cases|deaths)$'), NULL),
    len([cell FOR cell IN [total_cases, new_cases, total_deaths, new_deaths] IF cell < 0])::INT
        AS negative_count
FROM ({{screened_submissions}})
WHERE feed = 'cases'
