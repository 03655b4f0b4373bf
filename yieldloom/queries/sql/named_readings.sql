-- Readings of the growing months that name a municipality, with their season.
-- uses: typed_climate
SELECT reading_id, name AS municipality, obs_date, received_at,
    (year(obs_date) - (month(obs_date) < 9)::INT)::INT AS season_start,
    soil, altitude, tmax, tmin, tmed, rh, wind, rs, rain
FROM typed_climate
WHERE month(obs_date) NOT BETWEEN 4 AND 8 AND name IS NOT NULL
