WITH walk AS MATERIALIZED ({{page_walk}}), failed AS (FROM walk WHERE failure IS NOT NULL)
SELECT source_id, feed, origin, position, {{raw_fields}}
FROM (
    SELECT source_id, feed, 'api' AS origin,
        records_before + generate_subscripts(records, 1) - 1 AS position, unnest(records) AS record
    FROM walk ANTI JOIN failed USING (source_id)
    UNION ALL
    SELECT source_id, feed, 'fallback', position, record
    FROM ({{fallback_records}}) SEMI JOIN failed USING (source_id)
)
