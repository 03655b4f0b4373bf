-- The wide feature set, with frames across seasons.
-- uses: panel, annual_water_balance
WITH summed AS (
    SELECT *,
        sum(rain) OVER last_30 AS rain_30,
        sum(rain) OVER last_60 AS rain_60,
        sum(rain) OVER last_90 AS rain_90,
        sum(gdd) OVER last_30 AS gdd_30,
        sum(gdd) OVER last_60 AS gdd_60,
        sum(gdd) OVER last_90 AS gdd_90,
        sum(heat_flag) OVER last_30::INT AS heat_30,
        sum(dry_flag) OVER last_30::INT AS dry_30
    FROM panel
    WINDOW series AS (PARTITION BY grain, municipality ORDER BY period_start),
        last_30 AS (series ROWS 29 PRECEDING),
        last_60 AS (series ROWS 59 PRECEDING),
        last_90 AS (series ROWS 89 PRECEDING)
),
lags AS (
    SELECT grain, municipality, season_start,
        lag(avg(rain)) OVER by_time AS prev_rain_mean,
        lag(avg(ndvi)) OVER by_time AS prev_ndvi_mean
    FROM panel
    GROUP BY grain, municipality, season_start
    WINDOW by_time AS (PARTITION BY grain, municipality ORDER BY season_start)
)
SELECT grain, municipality, period_start, season_start, tmax, tmin, tmed, rh, wind, rs, rain, ndvi, gdd, vpd,
    rain_30, rain_60, rain_90, gdd_30, gdd_60, gdd_90, heat_30, dry_30,
    coalesce(round(rain_60, 6) < 150, false)::INT AS drought_flag,
    rain_90 * gdd_90 AS rain_90_x_gdd_90, ndvi * rain_90 AS ndvi_x_rain_90, ndvi * gdd_90 AS ndvi_x_gdd_90,
    ndvi * rs AS ndvi_x_rs, tmed ^ 2 AS tmed_sq, ndvi ^ 2 AS ndvi_sq, (tmed - 24) ^ 2 AS tmed_dev_sq,
    prev_rain_mean, prev_ndvi_mean, prev_reserve, prev_year_rain
FROM summed
JOIN lags USING (grain, municipality, season_start)
LEFT JOIN annual_water_balance ON municipality_key = lower(municipality) AND obs_year = season_start
