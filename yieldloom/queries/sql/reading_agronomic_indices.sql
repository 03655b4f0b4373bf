-- Indices and stress flags of every raw reading.
-- uses: typed_climate
WITH unbounded AS (
    SELECT *, (tmax + tmin) / 2 - 10 AS degrees, (tmed - 24) ^ 2 AS deviation,
        0.6108 * exp(17.27 * tmed / nullif(tmed + 237.3, 0)) * (1 - rh / 100) AS mean_deficit,
        0.6108 * exp(17.27 * tmax / nullif(tmax + 237.3, 0)) * (1 - rh / 100) AS peak_deficit
    FROM typed_climate
)
SELECT reading_id,
    CASE WHEN isfinite(degrees) THEN greatest(degrees, 0) END AS gdd,
    CASE WHEN isfinite(mean_deficit) THEN greatest(mean_deficit, 0) END AS vpd,
    CASE WHEN isfinite(peak_deficit) THEN peak_deficit END AS vpd_tmax,
    CASE WHEN isfinite(deviation) THEN deviation END AS tmed_dev_sq,
    coalesce(tmax > 34, false)::INT AS heat_flag, coalesce(rain < 1, false)::INT AS dry_flag
FROM unbounded
