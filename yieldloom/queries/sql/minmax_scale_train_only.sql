-- The monthly model features scaled by the extremes of the training seasons.
-- uses: monthly_features
WITH filled AS (
    SELECT {'municipality': municipality, 'obs_year': obs_year, 'obs_month': obs_month, 'soil': soil,
            'is_test': season_start = 2023} AS id,
        coalesce(COLUMNS([
            'tmax', 'tmin', 'tmed', 'rh', 'wind', 'rs', 'rain', 'ndvi', 'gdd', 'vpd', 'ndvi_x_rs', 'ndvi_sq',
            'tmed_sq', 'tmed_dev_sq', 'prev_rain_total', 'prev_ndvi_mean']), 0)
    FROM monthly_features
)
SELECT unnest(id),
    CASE WHEN bool_or(NOT id.is_test) OVER () THEN coalesce(
        (COLUMNS(* EXCLUDE (id)) - min(COLUMNS(* EXCLUDE (id))) FILTER (NOT id.is_test) OVER ())
        / nullif(max(COLUMNS(* EXCLUDE (id))) FILTER (NOT id.is_test) OVER ()
            - min(COLUMNS(* EXCLUDE (id))) FILTER (NOT id.is_test) OVER (), 0),
        0) END
FROM filled
