-- Size and mean yield of the nine stored tables.
-- uses: ndvi_prepare, yield_prepare, climate_prepare, daily_features, monthly_features, season_features
SELECT 'ndvi_prepare' AS table_name, 'processed' AS stage, count(*) AS n_rows, NULL::DOUBLE AS mean_yield
FROM ndvi_prepare
UNION ALL SELECT 'yield_prepare', 'processed', count(*), avg(yield_sc_ha) FROM yield_prepare
UNION ALL SELECT 'climate_prepare', 'processed', count(*), NULL FROM climate_prepare
UNION ALL SELECT 'daily_master', 'master', count(*), avg(yield_sc_ha) FROM daily_master
UNION ALL SELECT 'monthly_master', 'master', count(*), avg(yield_sc_ha) FROM monthly_master
UNION ALL SELECT 'season_master', 'master', count(*), avg(yield_sc_ha) FROM season_master
UNION ALL SELECT 'daily_features', 'features', count(*), avg(yield_sc_ha) FROM daily_features
UNION ALL SELECT 'monthly_features', 'features', count(*), avg(yield_sc_ha) FROM monthly_features
UNION ALL SELECT 'season_features', 'features', count(*), avg(yield_sc_ha) FROM season_features
