-- What is landed when no source has an address.
SELECT source_id, feed, 'fallback' AS origin, position, {{raw_fields}}
FROM ({{fallback_records}})
