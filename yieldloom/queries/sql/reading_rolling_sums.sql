-- Rolling sums over each municipality's readings.
-- uses: named_readings
SELECT reading_id, municipality, obs_date,
    sum(rain) OVER last_30 AS rain_30,
    sum(rain) OVER last_60 AS rain_60,
    sum(rain) OVER last_90 AS rain_90,
    sum(gdd) OVER last_30 AS gdd_30,
    sum(gdd) OVER last_60 AS gdd_60,
    sum(gdd) OVER last_90 AS gdd_90,
    count(*) FILTER (tmax > 34) OVER last_30::INT AS heat_30,
    count(*) FILTER (rain < 1) OVER last_30::INT AS dry_30
FROM (
    SELECT *, CASE WHEN tmax + tmin IS NOT NULL THEN greatest((tmax + tmin) / 2 - 10, 0) END AS gdd
    FROM named_readings
)
WINDOW series AS (PARTITION BY municipality ORDER BY obs_date, reading_id),
    last_30 AS (series ROWS 29 PRECEDING),
    last_60 AS (series ROWS 59 PRECEDING),
    last_90 AS (series ROWS 89 PRECEDING)
