-- The last accepted vaccination submission of each location and day.
SELECT * FROM ({{accepted_vax_state}})
QUALIFY seq = max(seq) OVER (PARTITION BY state_code, report_date)
