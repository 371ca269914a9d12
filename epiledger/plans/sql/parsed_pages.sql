-- Every recorded response with its failure, or else its records.
SELECT *, if(failure IS NULL, elements, NULL) AS records
FROM (
    SELECT *,
        CASE
            WHEN http_status IS NULL THEN 'no_response'
            WHEN http_status >= 400 THEN 'http_error'
            WHEN json_type(document) IS DISTINCT FROM 'ARRAY' THEN 'bad_body'
            WHEN len([e FOR e IN elements IF json_type(e) = 'OBJECT']) < len(elements)
                THEN 'bad_body'
        END AS failure
    FROM (
        SELECT *, TRY_CAST(body AS JSON) AS document, json_extract(document, '$[*]') AS elements
        FROM api_pages
    )
)
