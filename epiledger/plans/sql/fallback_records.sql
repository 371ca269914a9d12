-- The records of every fallback file, as JSON objects keyed by its header.
WITH lines AS (
    SELECT source_id, feed, unnest(lines) AS line, generate_subscripts(lines, 1) - 2 AS position
    FROM (
        SELECT source_id, feed,
            regexp_extract_all(fallback_csv, '("[^"]*"|[^"\r\n])+') AS lines
        FROM feed_sources
    )
), cells AS (
    SELECT source_id, feed, position, generate_subscripts(cells, 1) AS place, unnest(cells) AS cell
    FROM (SELECT *, regexp_extract_all(line || ',', '(("[^"]*"|[^",])*),', 1) AS cells FROM lines)
), texts AS (
    SELECT *, nullif(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '') AS text
    FROM cells
)
SELECT body.source_id, body.feed, body.position,
    json_group_object(coalesce(header.text, ''), body.text) AS record
FROM texts body
JOIN texts header USING (source_id, place)
WHERE header.position = -1 AND body.position >= 0
GROUP BY ALL
