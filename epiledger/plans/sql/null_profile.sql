WITH cleaned AS (
    SELECT 'cases' AS feed, to_json(report) AS record FROM ({{clean_cases}}) report
    UNION ALL SELECT 'vax_state', to_json(report) FROM ({{clean_vax_state}}) report
    UNION ALL SELECT 'vax_national', to_json(report) FROM ({{clean_vax_national}}) report
)
SELECT feed, column_name, count(*) AS row_count,
    count(*) FILTER ((record ->> column_name) IS NULL) AS null_count,
    round_even(null_count / row_count * 100 * 10, 0) / 10 AS null_pct
FROM (SELECT *, unnest(json_keys(record)) AS column_name FROM cleaned)
GROUP BY feed, column_name
HAVING null_pct > 0
