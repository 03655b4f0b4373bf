-- Pairwise correlations of the synergy features at each grain.
-- uses: synergy_features
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM synergy_features),
cells AS (
    UNPIVOT (SELECT row_no, grain, COLUMNS([
        'yield_exact', 'ndvi', 'rain', 'rs', 'tmed', 'gdd', 'vpd_tmax', 'rain_90', 'gdd_90',
        'rain_90_x_gdd_90', 'ndvi_x_rs', 'ndvi_x_rain_90', 'tmed_sq', 'tmed_dev_sq', 'heat_30', 'dry_30'
    ])::DOUBLE FROM numbered)
    ON COLUMNS(* EXCLUDE (grain, row_no)) INTO NAME feature VALUE value
),
variables AS (
    SELECT unnest([
        'yield_exact', 'ndvi', 'rain', 'rs', 'tmed', 'gdd', 'vpd_tmax', 'rain_90', 'gdd_90',
        'rain_90_x_gdd_90', 'ndvi_x_rs', 'ndvi_x_rain_90', 'tmed_sq', 'tmed_dev_sq', 'heat_30', 'dry_30']) AS feature
),
found AS (
    SELECT x.grain, x.feature AS feature_x, y.feature AS feature_y, count(*) AS n_pairs,
        CASE WHEN min(x.value) < max(x.value) AND min(y.value) < max(y.value)
            THEN corr(x.value, y.value) END AS pearson
    FROM cells x JOIN cells y USING (row_no)
    GROUP BY ALL
)
SELECT grain, feature_x, feature_y, coalesce(n_pairs, 0) AS n_pairs, pearson
FROM (
    SELECT unnest(['daily', 'monthly', 'season']) AS grain, *
    FROM (SELECT feature AS feature_x, unnest((SELECT list(feature) FROM variables)) AS feature_y FROM variables)
)
LEFT JOIN found USING (grain, feature_x, feature_y)
