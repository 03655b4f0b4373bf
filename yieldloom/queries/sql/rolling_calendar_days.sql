-- Rain and heat sums over calendar days.
-- uses: daily_master
SELECT municipality, obs_date,
    count(*) OVER last_30::INT AS days_30,
    count(*) OVER last_60::INT AS days_60,
    count(*) OVER last_90::INT AS days_90,
    CASE WHEN count(*) OVER last_30 >= 15 THEN sum(coalesce(rain, 0)) OVER last_30 END AS rain_30,
    CASE WHEN count(*) OVER last_60 >= 30 THEN sum(coalesce(rain, 0)) OVER last_60 END AS rain_60,
    CASE WHEN count(*) OVER last_90 >= 45 THEN sum(coalesce(rain, 0)) OVER last_90 END AS rain_90,
    CASE WHEN count(*) OVER last_30 >= 15 THEN sum(coalesce(gdd, 0)) OVER last_30 END AS gdd_30,
    CASE WHEN count(*) OVER last_60 >= 30 THEN sum(coalesce(gdd, 0)) OVER last_60 END AS gdd_60,
    CASE WHEN count(*) OVER last_90 >= 45 THEN sum(coalesce(gdd, 0)) OVER last_90 END AS gdd_90
FROM (SELECT *, greatest((tmax + tmin) / 2 - 10, 0) AS gdd FROM daily_master)
WINDOW series AS (PARTITION BY municipality, season_start ORDER BY obs_date),
    last_30 AS (series RANGE INTERVAL 29 DAYS PRECEDING),
    last_60 AS (series RANGE INTERVAL 59 DAYS PRECEDING),
    last_90 AS (series RANGE INTERVAL 89 DAYS PRECEDING)
