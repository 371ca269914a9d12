-- A select list that takes the raw fields of a row's feed out of its JSON record.
if(feed = 'cases', record ->> 'submission_date', NULL) AS submission_date,
if(feed = 'cases', record ->> 'state', NULL) AS state,
if(feed = 'cases', record ->> 'tot_cases', NULL) AS tot_cases,
if(feed = 'cases', record ->> 'new_case', NULL) AS new_case,
if(feed = 'cases', record ->> 'tot_death', NULL) AS tot_death,
if(feed = 'cases', record ->> 'new_death', NULL) AS new_death,
if(feed != 'cases', record ->> 'date', NULL) AS date,
if(feed = 'vax_state', record ->> 'location', NULL) AS location,
if(feed != 'cases', record ->> 'administered_cum', NULL) AS administered_cum,
if(feed != 'cases', record ->> 'series_complete_cum', NULL) AS series_complete_cum,
if(feed != 'cases', record ->> 'booster_cum', NULL) AS booster_cum,
if(feed = 'vax_state', record ->> 'administered_janssen', NULL) AS administered_janssen,
if(feed = 'vax_state', record ->> 'administered_moderna', NULL) AS administered_moderna,
if(feed = 'vax_state', record ->> 'administered_pfizer', NULL) AS administered_pfizer
