-- Each run sees all that earlier runs saw, so after a load the store holds just that run's rows.
WITH offered AS MATERIALIZED (
    SELECT 1 AS run_no, star FROM (
        WITH raw_cases AS (FROM raw_cases WHERE received_at < '2021-12-01'),
            raw_vax_state AS (FROM raw_vax_state WHERE received_at < '2021-12-01'),
            raw_vax_national AS (FROM raw_vax_national WHERE received_at < '2021-12-01')
        FROM ({{cleaned_star_rows}})
    ) star
    UNION ALL SELECT 2, star FROM (
        WITH raw_cases AS (FROM raw_cases WHERE received_at < '2022-04-01'),
            raw_vax_state AS (FROM raw_vax_state WHERE received_at < '2022-04-01'),
            raw_vax_national AS (FROM raw_vax_national WHERE received_at < '2022-04-01')
        FROM ({{cleaned_star_rows}})
    ) star
    UNION ALL SELECT 3, star FROM ({{cleaned_star_rows}}) star
), compared AS (
    SELECT run_no, star.table_name, star.is_refused, star,
        lag(star) OVER (
            PARTITION BY star.is_refused, star.table_name, star.state_code, star.report_date
            ORDER BY run_no
        ) AS stored
    FROM offered
), counted AS (
    SELECT run_no, table_name, count(is_refused) AS batch_rows,
        count(*) FILTER (NOT is_refused AND stored IS NULL) AS inserted,
        count(*) FILTER (NOT is_refused AND stored IS NOT NULL AND star IS DISTINCT FROM stored)
            AS changed
    FROM (
        SELECT run_no,
            unnest(['dim_state', 'fact_cases', 'fact_vax_state', 'fact_vax_national']) AS table_name
        FROM (VALUES (1), (2), (3)) runs (run_no)
    ) LEFT JOIN compared USING (run_no, table_name)
    GROUP BY ALL
)
SELECT run_no, table_name,
    if(run_no IN (SELECT run_no FROM compared WHERE is_refused), 'refused', 'loaded') AS status,
    batch_rows, inserted, changed,
    (sum(inserted) OVER (PARTITION BY table_name ORDER BY run_no))::BIGINT AS stored_rows
FROM counted
