-- Yearly water reserve, with the figures of the year before.
-- uses: locale_climate_scan
WITH years AS (
    SELECT municipality_key, year(obs_date)::INT AS obs_year, count(*) AS n_lines,
        sum(coalesce(rain, 0)) AS rain_total, 0.8 * sum(coalesce(eto, 0)) AS crop_et_total,
        rain_total - crop_et_total AS surplus, least(greatest(surplus, 0), 780) AS reserve
    FROM locale_climate_scan
    GROUP BY 1, 2
)
SELECT *, lag(reserve) OVER by_time AS prev_reserve, lag(rain_total) OVER by_time AS prev_year_rain
FROM years
WINDOW by_time AS (PARTITION BY municipality_key ORDER BY obs_year)
