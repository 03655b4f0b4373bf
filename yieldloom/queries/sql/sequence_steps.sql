-- The rows of every feature table with their step in the season and their feature vector.
-- uses: daily_features, monthly_features, season_features
SELECT 'daily' AS grain, 210 AS length, municipality, season_start, season, region, soil,
    area, production, yield_sc_ha,
    row_number() OVER (PARTITION BY municipality, season_start ORDER BY obs_date) AS step,
    [tmax, tmin, tmed, rh, wind, rs, rain, ndvi, gdd, vpd, heat_30, dry_30, rain_30, rain_60, rain_90,
        gdd_30, gdd_60, gdd_90, ndvi_x_rs, ndvi_x_rain_90, ndvi_x_gdd_90, ndvi_sq, tmed_sq, tmed_dev_sq,
        prev_rain_total, prev_ndvi_mean] AS vector
FROM daily_features
UNION ALL
SELECT 'monthly', 7, municipality, season_start, season, region, soil, area, production, yield_sc_ha,
    row_number() OVER (PARTITION BY municipality, season_start ORDER BY obs_year, obs_month, soil),
    [tmax, tmin, tmed, rh, wind, rs, rain, ndvi, gdd, vpd, ndvi_x_rs, ndvi_sq, tmed_sq, tmed_dev_sq,
        prev_rain_total, prev_ndvi_mean]
FROM monthly_features
UNION ALL
SELECT 'season', 1, municipality, season_start, season, region, soil, area, production, yield_sc_ha,
    row_number() OVER (PARTITION BY municipality, season_start ORDER BY soil),
    [tmax, tmin, tmed, rh, wind, rs, rain, ndvi, gdd, vpd, ndvi_x_rs, ndvi_sq, tmed_sq, tmed_dev_sq,
        prev_rain_total, prev_ndvi_mean]
FROM season_features
