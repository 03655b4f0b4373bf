-- Climate readings of the growing months with their season.
-- uses: climate_prepare
SELECT reading_id, obs_date, (year(obs_date) - (month(obs_date) < 9)::INT)::INT AS season_start,
    * EXCLUDE (reading_id, obs_date)
FROM climate_prepare
