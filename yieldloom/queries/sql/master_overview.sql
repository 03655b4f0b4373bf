-- Size, span and mean yield of each grain.
-- uses: panel
SELECT grain, count(*) AS n_rows, count(DISTINCT municipality) AS n_municipalities,
    min(period_start) AS first_period, max(period_start) AS last_period, avg(yield_sc_ha) AS mean_yield
FROM panel
GROUP BY grain
