SELECT page_id, source_id, position, submission_date, state, tot_cases, new_case, tot_death,
    new_death
FROM (
    SELECT page_id, source_id, position, {{raw_fields}}
    FROM (
        SELECT page_id, source_id, feed, unnest(records) AS record,
            page_offset + generate_subscripts(records, 1) - 1 AS position
        FROM ({{parsed_pages}}) JOIN feed_sources USING (source_id)
        WHERE feed = 'cases'
    )
)
