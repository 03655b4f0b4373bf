-- Season totals lagged in the text order of their labels.
-- uses: season_totals
SELECT *, lag(season) OVER by_label AS prev_season, lag(rain_total) OVER by_label AS prev_rain_total,
    lag(ndvi_mean) OVER by_label AS prev_ndvi_mean
FROM season_totals
WINDOW by_label AS (PARTITION BY municipality ORDER BY season, season_start)
