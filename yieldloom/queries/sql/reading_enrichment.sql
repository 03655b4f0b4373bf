-- Every reading with its season, vegetation index and harvest.
-- uses: typed_climate, ndvi_monthly_mean, newest_harvests
WITH readings AS (
    SELECT reading_id, name AS municipality, obs_date, year(obs_date) AS obs_year, month(obs_date) AS obs_month,
        (year(obs_date) - (month(obs_date) < 9)::INT)::INT AS season_start,
        printf('%02d/%02d', season_start % 100, (season_start + 1) % 100) AS season
    FROM typed_climate
)
SELECT reading_id, municipality, obs_date, season_start, season, ndvi,
    report_id, region, area, production, yield_sc_ha
FROM readings
LEFT JOIN ndvi_monthly_mean USING (municipality, season, season_start, obs_year, obs_month)
LEFT JOIN newest_harvests USING (municipality, season)
