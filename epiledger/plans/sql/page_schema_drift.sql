WITH records AS MATERIALIZED (
    SELECT feed, page_id, unnest(records) AS record
    FROM ({{parsed_pages}}) JOIN feed_sources USING (source_id)
), totals AS (
    SELECT feed, count(*) AS all_records, count(DISTINCT page_id) AS all_pages
    FROM records GROUP BY ALL
), seen AS (
    SELECT feed, field_name, count(*) AS hits, count(DISTINCT page_id) AS pages_hit,
        count(*) FILTER (json_type(record, '/' || field_name) = 'NULL') AS nulls_seen,
        count(*) FILTER (json_type(record, '/' || field_name) NOT IN ('NULL', 'VARCHAR'))
            AS others_seen
    FROM (SELECT *, unnest(json_keys(record)) AS field_name FROM records)
    GROUP BY ALL
), expected AS (
    SELECT feed, unnest(fields) AS field_name, TRUE AS is_listed
    FROM (VALUES
        ('cases', ['submission_date', 'state', 'tot_cases', 'new_case', 'tot_death', 'new_death']),
        ('vax_state', ['date', 'location', 'administered_cum', 'series_complete_cum', 'booster_cum',
            'administered_janssen', 'administered_moderna', 'administered_pfizer']),
        ('vax_national', ['date', 'administered_cum', 'series_complete_cum', 'booster_cum'])
    ) feeds (feed, fields)
)
SELECT feed, field_name, is_listed IS NOT NULL AS is_expected,
    coalesce(hits, 0) AS records_with, all_records - coalesce(hits, 0) AS records_without,
    coalesce(nulls_seen, 0) AS null_values, coalesce(others_seen, 0) AS non_text_values,
    all_pages - coalesce(pages_hit, 0) AS pages_without
FROM seen FULL JOIN expected USING (feed, field_name) JOIN totals USING (feed)
