-- The daily master with filled gaps, rolling sums within seasons, and lags.
-- uses: daily_master
WITH filled AS (
    SELECT * REPLACE (coalesce(rain, 0) AS rain, coalesce(tmax, tmed) AS tmax),
        greatest((daily_master.tmax + tmin) / 2 - 10, 0) AS gdd,
        CASE WHEN isfinite(0.6108 * exp(17.27 * tmed / nullif(tmed + 237.3, 0)) * (1 - rh / 100))
            THEN greatest(0.6108 * exp(17.27 * tmed / nullif(tmed + 237.3, 0)) * (1 - rh / 100), 0) END AS vpd
    FROM daily_master
),
flagged AS (
    SELECT *, coalesce(round(tmax, 6) > 34, false)::INT AS heat_flag, (round(rain, 6) < 1)::INT AS dry_flag
    FROM filled
),
summed AS (
    SELECT *,
        CASE WHEN count(*) OVER last_30 >= 15 THEN sum(heat_flag) OVER last_30 END::INT AS heat_30,
        CASE WHEN count(*) OVER last_30 >= 15 THEN sum(dry_flag) OVER last_30 END::INT AS dry_30,
        CASE WHEN count(*) OVER last_30 >= 15 THEN sum(rain) OVER last_30 END AS rain_30,
        CASE WHEN count(*) OVER last_60 >= 30 THEN sum(rain) OVER last_60 END AS rain_60,
        CASE WHEN count(*) OVER last_90 >= 45 THEN sum(rain) OVER last_90 END AS rain_90,
        CASE WHEN count(*) OVER last_30 >= 15 THEN sum(gdd) OVER last_30 END AS gdd_30,
        CASE WHEN count(*) OVER last_60 >= 30 THEN sum(gdd) OVER last_60 END AS gdd_60,
        CASE WHEN count(*) OVER last_90 >= 45 THEN sum(gdd) OVER last_90 END AS gdd_90
    FROM flagged
    WINDOW series AS (PARTITION BY municipality, season_start ORDER BY obs_date),
        last_30 AS (series ROWS 29 PRECEDING),
        last_60 AS (series ROWS 59 PRECEDING),
        last_90 AS (series ROWS 89 PRECEDING)
),
lags AS (
    SELECT municipality, season_start,
        lag(sum(rain)) OVER by_time AS prev_rain_total,
        lag(avg(ndvi)) OVER by_time AS prev_ndvi_mean
    FROM filled
    GROUP BY municipality, season_start
    WINDOW by_time AS (PARTITION BY municipality ORDER BY season_start)
)
SELECT summed.*,
    ndvi * rs AS ndvi_x_rs, ndvi * rain_90 AS ndvi_x_rain_90, ndvi * gdd_90 AS ndvi_x_gdd_90,
    ndvi ^ 2 AS ndvi_sq, tmed ^ 2 AS tmed_sq, (tmed - 24) ^ 2 AS tmed_dev_sq,
    prev_rain_total, prev_ndvi_mean
FROM summed JOIN lags USING (municipality, season_start)
