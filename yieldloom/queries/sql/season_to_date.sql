-- Rain, degree days and stress days of each season so far.
-- uses: daily_weather
SELECT municipality, season_start, count(*)::INT AS n_days, max(obs_date) AS last_day,
    sum(coalesce(rain, 0)) AS rain_total, sum(greatest((tmax + tmin) / 2 - 10, 0)) AS gdd_total,
    count(*) FILTER (round(coalesce(tmax, tmed), 6) > 34)::INT AS heat_days,
    count(*) FILTER (round(coalesce(rain, 0), 6) < 1)::INT AS dry_days
FROM daily_weather
GROUP BY municipality, season_start
