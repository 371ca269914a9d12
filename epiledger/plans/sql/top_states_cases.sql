SELECT row_number() OVER (ORDER BY total_cases DESC NULLS LAST, state_code) AS position, *
FROM ({{peak_totals}})
QUALIFY position <= 15
