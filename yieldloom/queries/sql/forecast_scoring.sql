-- Scores of the naive forecasts in both units.
-- uses: season_master_narrow
WITH earlier AS (
    SELECT this.season_start, this.municipality, this.area, this.production, this.yield_sc_ha,
        arg_max(past.yield_sc_ha, past.season_start) AS previous, avg(past.yield_sc_ha) AS history
    FROM season_master_narrow this
    JOIN season_master_narrow past ON past.municipality = this.municipality AND past.season_start < this.season_start
    GROUP BY ALL
),
forecasts AS (
    SELECT *, unnest(['previous', 'history', 'ensemble']) AS model,
        unnest([previous, history, (previous + history) / 2]) AS sacks
    FROM earlier
),
compared AS (
    SELECT season_start, model, 'sc_ha' AS unit, yield_sc_ha AS actual, sacks AS predicted FROM forecasts
    UNION ALL
    SELECT season_start, model, 'tonnes', production, sacks * area * 60 / 1000 FROM forecasts
)
SELECT season_start, model, unit, count(*) AS n_rows,
    CASE WHEN min(actual) < max(actual) THEN 1 - avg((predicted - actual) ^ 2) / var_pop(actual) END AS r2,
    sqrt(avg((predicted - actual) ^ 2)) AS rmse
FROM compared
GROUP BY ALL
