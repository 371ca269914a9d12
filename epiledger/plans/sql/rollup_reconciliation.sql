SELECT report_date, measure,
    max(figure) FILTER (state_code = 'US') AS rollup_value,
    sum(figure) FILTER (state_code != 'US') AS location_sum,
    count(figure) FILTER (state_code != 'US') AS location_count,
    rollup_value - location_sum AS difference,
    difference / nullif(rollup_value, 0) * 100 AS difference_pct
FROM stored_cases UNPIVOT INCLUDE NULLS (figure FOR measure IN (new_cases, new_deaths))
GROUP BY report_date, measure
