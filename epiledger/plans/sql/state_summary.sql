WITH series AS ({{state_series}})
SELECT statistic, round_even(COLUMNS('new_') * 10, 0) / 10
FROM (
    SELECT 'count' AS statistic, count(COLUMNS('(cases|deaths)$'))::DOUBLE FROM series
    UNION ALL SELECT 'mean', avg(new_cases), avg(new_deaths) FROM series
    UNION ALL SELECT 'std', stddev_samp(new_cases), stddev_samp(new_deaths) FROM series
    UNION ALL SELECT 'min', min(new_cases), min(new_deaths) FROM series
    UNION ALL SELECT '25%', quantile_cont(COLUMNS('(cases|deaths)$'), 0.25) FROM series
    UNION ALL SELECT '50%', quantile_cont(COLUMNS('(cases|deaths)$'), 0.5) FROM series
    UNION ALL SELECT '75%', quantile_cont(COLUMNS('(cases|deaths)$'), 0.75) FROM series
    UNION ALL SELECT 'max', max(new_cases), max(new_deaths) FROM series
)
