-- What the yield floor removes per grain and season.
-- uses: panel
SELECT grain, season_start, count(*) AS n_rows, count(*) FILTER (yield_exact < 10) AS n_removed,
    count(DISTINCT municipality) FILTER (yield_exact < 10) AS municipalities_removed,
    avg(yield_exact) AS mean_before, avg(yield_exact) FILTER (yield_exact >= 10) AS mean_after
FROM panel
GROUP BY grain, season_start
