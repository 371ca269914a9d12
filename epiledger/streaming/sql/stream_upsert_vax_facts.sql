WITH winners AS MATERIALIZED ({{final_vax_state}})
SELECT * EXCLUDE (seq, received_at, population), seq FROM winners
UNION ALL BY NAME
SELECT * EXCLUDE (id) FROM stored_vax_state ANTI JOIN winners USING (state_code, report_date)
