WITH national AS (FROM stored_vax_national)
SELECT * FROM ({{daily_doses}})
WHERE report_date >= (SELECT min(report_date) FROM stored_cases)
    AND report_date <= (SELECT max(report_date) FROM stored_cases)
