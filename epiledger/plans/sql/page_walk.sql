-- Each request that a client makes when it pages through a source.
WITH RECURSIVE responses AS MATERIALIZED ({{parsed_pages}}), requests AS (
    SELECT source_id, feed, page_limit, 0::BIGINT AS page_offset, 0::BIGINT AS records_before
    FROM feed_sources
    UNION ALL
    SELECT source_id, feed, page_limit, page_offset + page_limit, records_before + len(records)
    FROM requests JOIN responses USING (source_id, page_offset)
    WHERE len(records) >= page_limit
)
SELECT requests.*, records, if(page_id IS NULL, 'missing_page', failure) AS failure
FROM requests LEFT JOIN responses USING (source_id, page_offset)
