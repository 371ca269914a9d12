-- A select list that reads date_text as report_date and each <measure>_raw as <measure>.
CASE
    WHEN regexp_matches(date_text, '^ *[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]|$)')
        AND NOT starts_with(ltrim(date_text, ' '), '0000')
    THEN TRY_CAST(left(ltrim(date_text, ' '), 10) AS DATE)
END AS report_date,
CASE
    WHEN regexp_full_match(
            COLUMNS('^(.*)_raw$'), ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *'
        )
        AND isfinite(TRY_CAST(COLUMNS('^(.*)_raw$') AS DOUBLE))
    THEN TRY_CAST(COLUMNS('^(.*)_raw$') AS DOUBLE)
END AS "\1"
