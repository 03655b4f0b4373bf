-- Pairwise correlations of yield and the main monthly features.
-- uses: monthly_features
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM monthly_features),
cells AS (
    UNPIVOT (SELECT row_no, COLUMNS([
        'yield_sc_ha', 'tmax', 'tmin', 'tmed', 'rh', 'wind', 'rs', 'rain', 'ndvi', 'gdd', 'vpd',
        'prev_rain_total', 'prev_ndvi_mean'])::DOUBLE FROM numbered)
    ON COLUMNS(* EXCLUDE (row_no)) INTO NAME feature VALUE value
),
variables AS (
    SELECT unnest([
        'yield_sc_ha', 'tmax', 'tmin', 'tmed', 'rh', 'wind', 'rs', 'rain', 'ndvi', 'gdd', 'vpd',
        'prev_rain_total', 'prev_ndvi_mean']) AS feature
),
found AS (
    SELECT x.feature AS feature_x, y.feature AS feature_y, count(*) AS n_pairs,
        CASE WHEN min(x.value) < max(x.value) AND min(y.value) < max(y.value)
            THEN corr(x.value, y.value) END AS pearson
    FROM cells x JOIN cells y USING (row_no)
    GROUP BY ALL
)
SELECT feature_x, feature_y, coalesce(n_pairs, 0) AS n_pairs, pearson
FROM (SELECT feature AS feature_x, unnest((SELECT list(feature) FROM variables)) AS feature_y FROM variables)
LEFT JOIN found USING (feature_x, feature_y)
