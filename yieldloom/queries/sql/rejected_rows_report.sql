-- The first cleaning rule that each raw row fails, counted.
-- uses: typed_climate, typed_ndvi, typed_harvests
WITH study AS (SELECT DISTINCT municipality AS studied FROM study_municipalities),
outcomes AS (
    SELECT 'climate_readings' AS source,
        CASE WHEN obs_date IS NULL THEN 'bad_date' WHEN month(obs_date) BETWEEN 4 AND 8 THEN 'off_season'
            WHEN studied IS NULL THEN 'not_in_study' ELSE 'kept' END AS outcome
    FROM typed_climate LEFT JOIN study ON name = studied
    UNION ALL
    SELECT 'ndvi_readings',
        CASE WHEN studied IS NULL THEN 'not_in_study' WHEN obs_date IS NULL THEN 'bad_date'
            WHEN ndvi IS NULL THEN 'no_value' ELSE 'kept' END
    FROM typed_ndvi LEFT JOIN study ON municipality = studied
    UNION ALL
    SELECT 'harvest_reports',
        CASE WHEN area IS NULL OR production IS NULL THEN 'bad_number' WHEN area <= 0 THEN 'bad_area'
            WHEN studied IS NULL THEN 'not_in_study' ELSE 'kept' END
    FROM typed_harvests LEFT JOIN study ON name = studied
)
SELECT source, outcome, count(*) AS n_rows FROM outcomes GROUP BY source, outcome
