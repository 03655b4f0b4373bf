-- The daily model features between 0 and 1.
-- uses: daily_features
WITH filled AS (
    SELECT {'municipality': municipality, 'obs_date': obs_date, 'season_start': season_start} AS id,
        coalesce(COLUMNS([
            'tmax', 'tmin', 'tmed', 'rh', 'wind', 'rs', 'rain', 'ndvi', 'gdd', 'vpd', 'heat_30', 'dry_30',
            'rain_30', 'rain_60', 'rain_90', 'gdd_30', 'gdd_60', 'gdd_90', 'ndvi_x_rs', 'ndvi_x_rain_90',
            'ndvi_x_gdd_90', 'ndvi_sq', 'tmed_sq', 'tmed_dev_sq', 'prev_rain_total', 'prev_ndvi_mean']), 0)::DOUBLE
    FROM daily_features
)
SELECT unnest(id),
    coalesce(
        (COLUMNS(* EXCLUDE (id)) - min(COLUMNS(* EXCLUDE (id))) OVER ())
        / nullif(max(COLUMNS(* EXCLUDE (id))) OVER ()
            - min(COLUMNS(* EXCLUDE (id))) OVER (), 0),
        0)
FROM filled
