-- What becomes of each column of the climate feed.
WITH profile AS (
    SELECT
        unnest(['reading_id', 'obs_date', 'municipality', 'latitude', 'longitude', 'altitude', 'tmax', 'tmin',
            'tmed', 'rh', 'wind', 'rs', 'rain', 'pressure', 'soil', 'remark', 'received_at']) AS column_name,
        unnest(range(1, 18))::INT AS column_no,
        unnest([
            count(reading_id),
            count(obs_date),
            count(municipality),
            count(*) FILTER (isfinite(latitude)),
            count(*) FILTER (isfinite(longitude)),
            count(*) FILTER (isfinite(altitude)),
            count(*) FILTER (isfinite(tmax)),
            count(*) FILTER (isfinite(tmin)),
            count(*) FILTER (isfinite(tmed)),
            count(*) FILTER (isfinite(rh)),
            count(*) FILTER (isfinite(wind)),
            count(*) FILTER (isfinite(rs)),
            count(*) FILTER (isfinite(rain)),
            count(*) FILTER (isfinite(pressure)),
            count(soil),
            count(remark),
            count(received_at)
        ]) AS n_values
    FROM climate_readings
)
SELECT *, column_name NOT IN ('obs_date', 'municipality', 'soil', 'remark', 'received_at') AS is_numeric,
    CASE WHEN column_name IN ('latitude', 'longitude') THEN 'location'
        WHEN n_values = 0 THEN 'empty' ELSE 'kept' END AS decision
FROM profile
