-- Adds daily doses and their average to a table named national.
SELECT *,
    round_even(avg(daily_doses) OVER (ORDER BY report_date ROWS 6 PRECEDING), 0)
        AS daily_doses_7d_avg
FROM (
    SELECT report_date, doses_administered, fully_vaccinated, boosters,
        if(rise < 0, 0, rise) AS daily_doses
    FROM (
        SELECT *, doses_administered - lag(doses_administered) OVER (ORDER BY report_date) AS rise
        FROM national
    )
)
