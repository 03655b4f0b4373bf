-- The monthly master with indices, squares and lags.
-- uses: monthly_master
WITH lags AS (
    SELECT municipality, season_start,
        lag(sum(rain)) OVER by_time AS prev_rain_total,
        lag(avg(ndvi)) OVER by_time AS prev_ndvi_mean
    FROM monthly_master
    GROUP BY municipality, season_start
    WINDOW by_time AS (PARTITION BY municipality ORDER BY season_start)
)
SELECT monthly_master.*,
    CASE WHEN tmax + tmin IS NOT NULL THEN greatest((tmax + tmin) / 2 - 10, 0) END AS gdd,
    CASE WHEN isfinite(0.6108 * exp(17.27 * tmed / nullif(tmed + 237.3, 0)) * (1 - rh / 100))
        THEN greatest(0.6108 * exp(17.27 * tmed / nullif(tmed + 237.3, 0)) * (1 - rh / 100), 0) END AS vpd,
    ndvi * rs AS ndvi_x_rs, ndvi ^ 2 AS ndvi_sq, tmed ^ 2 AS tmed_sq, (tmed - 24) ^ 2 AS tmed_dev_sq,
    prev_rain_total, prev_ndvi_mean
FROM monthly_master JOIN lags USING (municipality, season_start)
