-- The attributes of the first row of each sequence.
-- uses: sequence_steps
SELECT grain, municipality, season_start, season, region, soil, area, production, yield_sc_ha,
    season_start = 2023 AS is_test
FROM sequence_steps
WHERE step = 1
