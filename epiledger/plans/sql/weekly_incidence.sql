WITH weeks AS (
    SELECT state_code, date_trunc('week', report_date)::DATE AS week_start,
        count(*) AS report_count, sum(new_cases) AS new_cases, sum(new_deaths) AS new_deaths
    FROM stored_cases
    GROUP BY ALL
)
SELECT this.*,
    round_even(this.new_cases / population * 100000 * 100, 0) / 100 AS cases_per_100k,
    (this.new_cases - previous.new_cases) / nullif(previous.new_cases, 0) * 100 AS change_pct
FROM weeks this
LEFT JOIN (FROM stored_states WHERE population > 0) USING (state_code)
LEFT JOIN weeks previous
    ON previous.state_code = this.state_code AND previous.week_start = this.week_start - 7
