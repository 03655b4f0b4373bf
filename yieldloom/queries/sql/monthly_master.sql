-- The daily master by month and soil.
-- uses: daily_master
SELECT municipality, season, season_start, obs_year, obs_month, region, soil,
    avg(altitude) AS altitude,
    avg(tmax) AS tmax,
    avg(tmin) AS tmin,
    avg(tmed) AS tmed,
    avg(rh) AS rh,
    avg(wind) AS wind,
    avg(rs) AS rs,
    coalesce(sum(rain), 0) AS rain,
    avg(ndvi) AS ndvi,
    area, production, yield_sc_ha
FROM daily_master
WHERE region IS NOT NULL AND soil IS NOT NULL
GROUP BY ALL
