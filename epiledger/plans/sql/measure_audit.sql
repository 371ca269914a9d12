WITH measures AS (
    SELECT feed, unnest(names) AS measure
    FROM (VALUES
        ('cases', ['total_cases', 'new_cases', 'total_deaths', 'new_deaths']),
        ('vax_state', ['doses_administered', 'fully_vaccinated', 'boosters', 'doses_janssen',
            'doses_moderna', 'doses_pfizer']),
        ('vax_national', ['doses_administered', 'fully_vaccinated', 'boosters'])
    ) feeds (feed, names)
), cells AS (
    SELECT feed, measure, seq, record ->> (measure || '_raw') AS text,
        (record ->> measure)::DOUBLE AS number
    FROM measures LEFT JOIN (
        SELECT feed, seq, to_json(submission) AS record
        FROM ({{screened_submissions}}) submission
        WHERE rejection IS NULL
    ) USING (feed)
)
SELECT feed, measure, count(seq) FILTER (text IS NULL) AS missing,
    count(text) FILTER (number IS NULL) AS unreadable,
    count(*) FILTER (number < 0) AS negative, count(*) FILTER (number >= 0) AS usable,
    min(number) AS min_value, max(number) AS max_value
FROM cells
GROUP BY feed, measure
