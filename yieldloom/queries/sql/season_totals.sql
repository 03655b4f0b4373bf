-- Total rain and mean vegetation index of each season.
-- uses: daily_master
SELECT municipality, season_start, season, coalesce(sum(rain), 0) AS rain_total, avg(ndvi) AS ndvi_mean
FROM daily_master
GROUP BY ALL
