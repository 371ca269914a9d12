SELECT feed, count(seq) AS rows_in,
    count(*) FILTER (rejection IN ('bad_date', 'null_code')) AS null_keys,
    count(*) FILTER (rejection = 'unknown_code') AS unknown_codes,
    coalesce(sum(negatives) FILTER (rejection IS NULL), 0)::BIGINT AS negative_values,
    count(*) FILTER (rejection IS NULL AND copy_no > 1) AS duplicates,
    count(*) FILTER (rejection IS NULL AND copy_no = 1) AS rows_out
FROM (VALUES ('cases'), ('vax_state'), ('vax_national')) feeds (feed)
LEFT JOIN (
    SELECT feed, seq, rejection,
        row_number() OVER (PARTITION BY feed, state_code, report_date) AS copy_no,
        len([cell FOR cell IN [
            total_cases, new_cases, total_deaths, new_deaths, doses_administered, fully_vaccinated,
            boosters, doses_janssen, doses_moderna, doses_pfizer
        ] IF cell < 0]) AS negatives
    FROM ({{screened_submissions}})
) USING (feed)
GROUP BY feed
