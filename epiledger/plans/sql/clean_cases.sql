WITH repaired AS (
    SELECT state_code, report_date, population, new_cases, new_deaths,
        last_value(total_cases IGNORE NULLS) OVER fillable AS filled_cases,
        last_value(total_deaths IGNORE NULLS) OVER fillable AS filled_deaths,
        total_cases - lag(total_cases) OVER series AS case_rise,
        total_deaths - lag(total_deaths) OVER series AS death_rise
    FROM ({{accepted_cases}})
    WINDOW series AS (PARTITION BY state_code ORDER BY report_date, seq),
        fillable AS (PARTITION BY state_code ORDER BY report_date, seq ROWS 3 PRECEDING)
    QUALIFY seq = max(seq) OVER (PARTITION BY state_code, report_date)
), daily AS (
    SELECT state_code, report_date,
        filled_cases AS total_cases,
        coalesce(new_cases, if(case_rise < 0, 0, case_rise)) AS new_cases,
        filled_deaths AS total_deaths,
        coalesce(new_deaths, if(death_rise < 0, 0, death_rise)) AS new_deaths,
        population
    FROM repaired
)
SELECT * EXCLUDE (population),
    round_even(avg(new_cases) OVER week * 10, 0) / 10 AS new_cases_7d_avg,
    round_even(avg(new_deaths) OVER week * 10, 0) / 10 AS new_deaths_7d_avg,
    round_even(total_cases / if(population > 0, population, NULL) * 100000 * 100, 0) / 100
        AS total_cases_per_100k,
    round_even(total_deaths / if(population > 0, population, NULL) * 100000 * 100, 0) / 100
        AS total_deaths_per_100k,
    population
FROM daily
WINDOW week AS (PARTITION BY state_code ORDER BY report_date ROWS 6 PRECEDING)
