-- One row per study municipality and day.
-- uses: named_readings
SELECT municipality, obs_date, season_start,
    printf('%02d/%02d', season_start % 100, (season_start + 1) % 100) AS season,
    year(obs_date)::INT AS obs_year, month(obs_date)::INT AS obs_month,
    first(soil ORDER BY reading_id) FILTER (soil IS NOT NULL) AS soil,
    avg(altitude) AS altitude,
    avg(tmax) AS tmax,
    avg(tmin) AS tmin,
    avg(tmed) AS tmed,
    avg(rh) AS rh,
    avg(wind) AS wind,
    avg(rs) AS rs,
    avg(rain) AS rain
FROM named_readings
WHERE municipality IN (SELECT municipality FROM study_municipalities)
GROUP BY municipality, obs_date, season_start
