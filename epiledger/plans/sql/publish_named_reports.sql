SELECT 'national_cases_trend' AS report_name, report_date::VARCHAR AS row_key, column_name,
    cell_value
FROM ({{national_cases_trend}})
    UNPIVOT INCLUDE NULLS (cell_value FOR column_name IN (new_cases, new_cases_7d_avg))
UNION ALL
SELECT 'top_states_cases', state_code, column_name, cell_value
FROM ({{top_states_cases}})
    UNPIVOT INCLUDE NULLS (cell_value FOR column_name IN (total_cases, total_deaths))
UNION ALL
SELECT 'national_vax_trend', report_date::VARCHAR, column_name, cell_value
FROM ({{national_vax_trend}})
    UNPIVOT INCLUDE NULLS (cell_value FOR column_name IN (
        doses_administered, fully_vaccinated, boosters, daily_doses, daily_doses_7d_avg
    ))
UNION ALL
SELECT 'latest_vax_by_state', state_code, column_name, cell_value
FROM ({{latest_vax_by_state}})
    UNPIVOT INCLUDE NULLS (cell_value FOR column_name IN (
        pct_fully_vaccinated, fully_vaccinated, population
    ))
UNION ALL
SELECT 'state_cases_vs_vax', state_code, column_name, cell_value
FROM ({{state_cases_vs_vax}})
    UNPIVOT INCLUDE NULLS (cell_value FOR column_name IN (
        total_cases_per_100k, total_deaths_per_100k, pct_fully_vaccinated
    ))
