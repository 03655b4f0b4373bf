-- The thirty summaries of each grain that correlate most with yield.
-- uses: sequence_summary, season_master_narrow
WITH candidates AS (
    SELECT grain, unnest([feature || '_mean', feature || '_max']) AS candidate,
        unnest([seq_mean, seq_max]) AS value, production * 1000 / 60 / area AS sacks
    FROM sequence_summary JOIN season_master_narrow USING (municipality, season_start)
    WHERE season_start <> 2023
),
correlated AS (
    SELECT grain, candidate, count(*) AS n_rows, corr(value, sacks) AS pearson
    FROM candidates
    GROUP BY grain, candidate
    HAVING max(value) - min(value) >= 1e-9 AND max(sacks) - min(sacks) >= 1e-9
)
SELECT *, row_number() OVER (PARTITION BY grain ORDER BY round(abs(pearson), 6) DESC, candidate)::INT AS strength_rank
FROM correlated
QUALIFY strength_rank <= 30
