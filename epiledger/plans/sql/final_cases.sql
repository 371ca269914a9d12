-- The last accepted case submission of each location and day.
SELECT * FROM ({{accepted_cases}})
QUALIFY seq = max(seq) OVER (PARTITION BY state_code, report_date)
