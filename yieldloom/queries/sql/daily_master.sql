-- Days with the vegetation index of their month and the harvest of their season.
-- uses: daily_weather, ndvi_monthly_mean, newest_harvests
SELECT municipality, obs_date, season, season_start, obs_year, obs_month, region, soil,
    altitude, tmax, tmin, tmed, rh, wind, rs, rain, ndvi, area, production, yield_sc_ha
FROM daily_weather
JOIN ndvi_monthly_mean USING (municipality, season, season_start, obs_year, obs_month)
JOIN newest_harvests USING (municipality, season)
WHERE ndvi IS NOT NULL
