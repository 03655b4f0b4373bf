-- Features whose frames run through each whole grain.
-- uses: panel
WITH summed AS (
    SELECT *, sum(rain) OVER last_90 AS rain_90, sum(gdd) OVER last_90 AS gdd_90,
        sum(heat_flag) OVER last_30::INT AS heat_30, sum(dry_flag) OVER last_30::INT AS dry_30
    FROM panel
    WINDOW series AS (PARTITION BY grain ORDER BY municipality, period_start),
        last_30 AS (series ROWS 29 PRECEDING),
        last_90 AS (series ROWS 89 PRECEDING)
)
SELECT grain, municipality, period_start, yield_exact, ndvi, rain, rs, tmed, gdd,
    CASE WHEN isfinite(0.6108 * exp(17.27 * tmax / nullif(tmax + 237.3, 0)) * (1 - rh / 100))
        THEN 0.6108 * exp(17.27 * tmax / nullif(tmax + 237.3, 0)) * (1 - rh / 100) END AS vpd_tmax,
    rain_90, gdd_90, rain_90 * gdd_90 AS rain_90_x_gdd_90, ndvi * rs AS ndvi_x_rs,
    ndvi * rain_90 AS ndvi_x_rain_90, tmed ^ 2 AS tmed_sq, (tmed - 24) ^ 2 AS tmed_dev_sq, heat_30, dry_30
FROM summed
