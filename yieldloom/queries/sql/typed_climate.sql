-- Every climate reading with its date parsed, its name stripped and only finite measures.
SELECT reading_id, municipality, soil, latitude, longitude, received_at,
    regexp_replace(municipality, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS name,
    CASE WHEN regexp_full_match(obs_date, '\d{4}-\d\d-\d\d') AND obs_date >= '0001' THEN try_cast(obs_date AS DATE) END
        AS obs_date,
    CASE WHEN isfinite(altitude) THEN altitude END AS altitude,
    CASE WHEN isfinite(tmax) THEN tmax END AS tmax,
    CASE WHEN isfinite(tmin) THEN tmin END AS tmin,
    CASE WHEN isfinite(tmed) THEN tmed END AS tmed,
    CASE WHEN isfinite(rh) THEN rh END AS rh,
    CASE WHEN isfinite(wind) THEN wind END AS wind,
    CASE WHEN isfinite(rs) THEN rs END AS rs,
    CASE WHEN isfinite(rain) THEN rain END AS rain
FROM climate_readings
