-- Scaled feature vectors, cut or padded to each grain's length.
-- uses: sequence_steps
WITH cells AS (
    SELECT grain, length, municipality, season_start, step,
        generate_subscripts(vector, 1) AS place, coalesce(unnest(vector), 0) AS value
    FROM sequence_steps
),
scaled AS (
    SELECT * REPLACE (
        coalesce((value - min(value) OVER feature) / nullif(max(value) OVER feature - min(value) OVER feature, 0), 0)
            AS value)
    FROM cells
    WINDOW feature AS (PARTITION BY grain, place)
),
steps AS (
    SELECT grain, length, municipality, season_start, step, list(value ORDER BY place) AS vector
    FROM scaled
    GROUP BY ALL
),
whole AS (SELECT grain, length, municipality, season_start, list(vector ORDER BY step) AS known FROM steps GROUP BY ALL)
SELECT grain, municipality, season_start, len(known)::INT AS n_rows, least(len(known), length)::INT AS n_steps,
    [coalesce(known[step], [0::DOUBLE FOR value IN known[1]]) FOR step IN range(1, length + 1)] AS vectors
FROM whole
