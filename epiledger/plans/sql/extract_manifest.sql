WITH walks AS (
    SELECT source_id, feed, max(failure) AS failure,
        max(page_offset) FILTER (failure IS NOT NULL) AS failed_offset,
        count(records) AS good_pages, coalesce(sum(len(records)), 0)::BIGINT AS page_records
    FROM ({{page_walk}})
    GROUP BY ALL
), files AS (
    SELECT source_id, count(*) AS file_records FROM ({{fallback_records}}) GROUP BY ALL
)
SELECT source_id, feed, if(failure IS NULL, 'api', 'fallback') AS origin, failure, failed_offset,
    good_pages, page_records,
    if(failure IS NULL, page_records, coalesce(file_records, 0)) AS record_count
FROM walks LEFT JOIN files USING (source_id)
