WITH extracted AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY source_id, position) AS seq, NULL AS received_at
    FROM ({{extract_feeds}})
),
raw_cases AS (FROM extracted WHERE feed = 'cases'),
raw_vax_state AS (FROM extracted WHERE feed = 'vax_state'),
raw_vax_national AS (FROM extracted WHERE feed = 'vax_national')
SELECT * EXCLUDE (is_refused) FROM ({{cleaned_star_rows}}) WHERE NOT is_refused
