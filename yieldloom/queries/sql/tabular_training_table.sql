-- The scaled and coded input of the tabular models.
-- uses: tabular_targets
WITH summed AS (
    SELECT {'grain': grain, 'municipality': municipality, 'period_start': period_start} AS id,
        coalesce(COLUMNS(['tmax', 'tmin', 'tmed', 'rh', 'wind', 'rs', 'rain', 'ndvi', 'gdd', 'vpd']), 0),
        sum(coalesce(rain, 0)) OVER last_30 AS rain_30,
        sum(coalesce(rain, 0)) OVER last_60 AS rain_60,
        sum(coalesce(rain, 0)) OVER last_90 AS rain_90,
        sum(coalesce(gdd, 0)) OVER last_30 AS gdd_30,
        sum(coalesce(gdd, 0)) OVER last_60 AS gdd_60,
        sum(coalesce(gdd, 0)) OVER last_90 AS gdd_90
    FROM tabular_targets
    WINDOW series AS (PARTITION BY grain, municipality ORDER BY period_start),
        last_30 AS (series ROWS 29 PRECEDING),
        last_60 AS (series ROWS 59 PRECEDING),
        last_90 AS (series ROWS 89 PRECEDING)
),
scaled AS (
    SELECT unnest(id),
        coalesce(
            (COLUMNS(* EXCLUDE (id)) - min(COLUMNS(* EXCLUDE (id))) OVER (PARTITION BY id.grain))
            / nullif(max(COLUMNS(* EXCLUDE (id))) OVER (PARTITION BY id.grain)
                - min(COLUMNS(* EXCLUDE (id))) OVER (PARTITION BY id.grain), 0),
            0)
    FROM summed
)
SELECT grain, municipality, period_start, season_start, scaled.* EXCLUDE (grain, municipality, period_start),
    CASE WHEN municipality IS NULL THEN -1
        ELSE dense_rank() OVER (PARTITION BY grain ORDER BY municipality NULLS LAST) - 1 END::INT AS municipality_code,
    CASE WHEN season IS NULL THEN -1
        ELSE dense_rank() OVER (PARTITION BY grain ORDER BY season NULLS LAST) - 1 END::INT AS season_code,
    CASE WHEN soil IS NULL THEN -1
        ELSE dense_rank() OVER (PARTITION BY grain ORDER BY soil NULLS LAST) - 1 END::INT AS soil_code,
    CASE WHEN region IS NULL THEN -1
        ELSE dense_rank() OVER (PARTITION BY grain ORDER BY region NULLS LAST) - 1 END::INT AS region_code,
    area, production, yield_exact, is_test
FROM scaled JOIN tabular_targets USING (grain, municipality, period_start)
