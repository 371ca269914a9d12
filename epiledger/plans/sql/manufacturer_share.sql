WITH month_ends AS (
    SELECT *, date_trunc('month', report_date)::DATE AS report_month,
        doses_administered - doses_janssen - doses_moderna - doses_pfizer AS unattributed
    FROM stored_vax_state
    WHERE state_code != 'US' AND unattributed IS NOT NULL
    QUALIFY report_date = max(report_date) OVER (PARTITION BY state_code, report_month)
)
SELECT report_month, maker, count(*) AS location_count, sum(given) AS doses,
    doses / nullif(sum(doses_administered), 0) * 100 AS share_pct
FROM month_ends
    UNPIVOT (given FOR maker IN (doses_janssen, doses_moderna, doses_pfizer, unattributed))
GROUP BY report_month, maker
