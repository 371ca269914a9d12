SELECT
    (SELECT sum(new_cases) FROM stored_cases WHERE state_code != 'US') AS total_new_cases,
    (SELECT sum(new_deaths) FROM stored_cases WHERE state_code != 'US') AS total_new_deaths,
    max(doses_administered) AS total_doses,
    max(fully_vaccinated) AS total_fully_vax
FROM stored_vax_national
