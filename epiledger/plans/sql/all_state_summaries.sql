SELECT state_code, measure, count(figure) AS value_count, avg(figure) AS mean_value,
    stddev_samp(figure) AS std_value, min(figure) AS min_value,
    quantile_cont(figure, 0.25) AS p25, quantile_cont(figure, 0.5) AS p50,
    quantile_cont(figure, 0.75) AS p75, max(figure) AS max_value,
    first(report_date ORDER BY figure DESC, report_date) FILTER (figure IS NOT NULL) AS peak_date
FROM stored_cases UNPIVOT INCLUDE NULLS (figure FOR measure IN (new_cases, new_deaths))
GROUP BY state_code, measure
