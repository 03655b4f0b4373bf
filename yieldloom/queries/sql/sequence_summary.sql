-- Mean and maximum of each scaled extended feature over a padded sequence.
-- uses: extended_features
WITH cells AS (
    UNPIVOT (
        SELECT grain, municipality, season_start,
            CASE grain WHEN 'daily' THEN 180 WHEN 'monthly' THEN 12 ELSE 1 END AS length,
            row_number() OVER (PARTITION BY grain, municipality, season_start ORDER BY period_start) AS step,
            coalesce(COLUMNS(* EXCLUDE (grain, municipality, season_start, period_start)), 0)::DOUBLE
        FROM extended_features
    ) ON COLUMNS(* EXCLUDE (grain, municipality, season_start, length, step)) INTO NAME feature VALUE value
),
scaled AS (
    SELECT * REPLACE (
        coalesce((value - min(value) OVER alike) / nullif(max(value) OVER alike - min(value) OVER alike, 0), 0)
            AS value)
    FROM cells
    WINDOW alike AS (PARTITION BY grain, feature)
)
SELECT grain, municipality, season_start, feature, count(*)::INT AS n_steps,
    sum(value) / length AS seq_mean, max(value) AS seq_max
FROM scaled
WHERE step <= length
GROUP BY grain, municipality, season_start, feature, length
