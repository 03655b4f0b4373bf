-- Which model features each feature table has.
-- uses: daily_features, monthly_features, season_features
WITH configured AS (
    SELECT feature_group, unnest(names) AS feature, group_no * 100 + generate_subscripts(names, 1) AS place
    FROM (VALUES
        (1, 'base', ['tmax', 'tmin', 'tmed', 'rh', 'wind', 'rs', 'rain', 'ndvi']),
        (2, 'agronomic', ['gdd', 'vpd']),
        (3, 'stress', ['heat_30', 'dry_30']),
        (4, 'accumulated', ['rain_30', 'rain_60', 'rain_90', 'gdd_30', 'gdd_60', 'gdd_90']),
        (5, 'interaction', ['ndvi_x_rs', 'ndvi_x_rain_90', 'ndvi_x_gdd_90']),
        (6, 'polynomial', ['ndvi_sq', 'tmed_sq', 'tmed_dev_sq']),
        (7, 'lag', ['prev_rain_total', 'prev_ndvi_mean'])
    ) groups(group_no, feature_group, names)
),
counts AS (
    SELECT 'daily' AS grain, *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM daily_features) ON COLUMNS(*) INTO NAME feature VALUE n_values)
    UNION ALL
    SELECT 'monthly' AS grain, *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM monthly_features) ON COLUMNS(*) INTO NAME feature VALUE n_values)
    UNION ALL
    SELECT 'season' AS grain, *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM season_features) ON COLUMNS(*) INTO NAME feature VALUE n_values)
)
SELECT grain, feature, feature_group, n_values IS NOT NULL AS present,
    CASE WHEN present THEN count(n_values) OVER (PARTITION BY grain ORDER BY place) END::INT AS feature_no,
    n_values
FROM (SELECT unnest(['daily', 'monthly', 'season']) AS grain, * FROM configured)
LEFT JOIN counts USING (grain, feature)
