-- The narrow masters of all grains, with the indices of each row.
-- uses: daily_master, monthly_master_narrow, season_master_narrow
SELECT * EXCLUDE (obs_date, obs_year, obs_month),
    production * 1000 / 60 / area AS yield_exact,
    CASE WHEN tmax + tmin IS NOT NULL THEN greatest((tmax + tmin) / 2 - 10, 0) END AS gdd,
    CASE WHEN isfinite(0.6108 * exp(17.27 * tmed / nullif(tmed + 237.3, 0)) * (1 - rh / 100))
        THEN greatest(0.6108 * exp(17.27 * tmed / nullif(tmed + 237.3, 0)) * (1 - rh / 100), 0) END AS vpd,
    coalesce(round(tmax, 6) > 34, false)::INT AS heat_flag,
    coalesce(round(rain, 6) < 1, false)::INT AS dry_flag
FROM (
    SELECT 'daily' AS grain, obs_date AS period_start, * FROM daily_master
    UNION ALL BY NAME SELECT 'monthly' AS grain, * FROM monthly_master_narrow
    UNION ALL BY NAME SELECT 'season' AS grain, * FROM season_master_narrow
)
