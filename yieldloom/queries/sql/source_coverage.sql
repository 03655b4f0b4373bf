-- What each source holds per study municipality.
-- uses: daily_weather, ndvi_monthly_mean, newest_harvests
WITH days AS (
    SELECT municipality, ndvi IS NOT NULL AS has_ndvi, report_id IS NOT NULL AS has_harvest
    FROM daily_weather
    LEFT JOIN newest_harvests USING (municipality, season)
    LEFT JOIN ndvi_monthly_mean USING (municipality, obs_year, obs_month)
)
SELECT studied AS municipality,
    (SELECT count(*) FROM days WHERE municipality = studied) AS climate_days,
    (SELECT count(ndvi) FROM ndvi_monthly_mean WHERE municipality = studied) AS ndvi_months,
    (SELECT count(*) FROM newest_harvests WHERE municipality = studied) AS harvest_seasons,
    (SELECT count(*) FROM days WHERE municipality = studied AND NOT has_ndvi) AS days_without_ndvi,
    (SELECT count(*) FROM days WHERE municipality = studied AND has_ndvi AND NOT has_harvest)
        AS days_without_harvest,
    (SELECT count(*) FROM days WHERE municipality = studied AND has_ndvi AND has_harvest) AS master_days
FROM (SELECT DISTINCT municipality AS studied FROM study_municipalities)
