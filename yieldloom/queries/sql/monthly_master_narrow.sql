-- The daily master with one row per municipality and month.
-- uses: daily_master
SELECT make_date(obs_year, obs_month, 1) AS period_start,
    municipality, season, season_start, obs_year, obs_month, region,
    first(soil ORDER BY obs_date) FILTER (soil IS NOT NULL) AS soil,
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
GROUP BY ALL
