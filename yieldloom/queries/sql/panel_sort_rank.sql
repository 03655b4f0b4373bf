-- Positions of the readings by municipality and time.
-- uses: named_readings
SELECT reading_id, municipality, obs_date, season_start,
    row_number() OVER (ORDER BY municipality, obs_date, reading_id) AS panel_position,
    row_number() OVER (PARTITION BY municipality ORDER BY obs_date, reading_id) AS municipality_position,
    row_number() OVER (PARTITION BY municipality, season_start ORDER BY obs_date, reading_id) AS season_position
FROM named_readings
