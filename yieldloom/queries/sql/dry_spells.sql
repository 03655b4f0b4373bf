-- Runs of dry days on consecutive dates.
-- uses: daily_master
WITH dry_days AS (
    SELECT *,
        lag(obs_date) OVER (PARTITION BY municipality ORDER BY obs_date) IS DISTINCT FROM obs_date - 1 AS opens
    FROM daily_master
    WHERE round(rain, 6) < 1
),
spells AS (
    SELECT *, max(obs_date) FILTER (opens) OVER (PARTITION BY municipality ORDER BY obs_date) AS first_day
    FROM dry_days
)
SELECT municipality, first_day, max(obs_date) AS last_day, first(season ORDER BY obs_date) AS season,
    count(*)::INT AS n_days, count(*) FILTER (round(tmax, 6) > 34)::INT AS heat_days
FROM spells
GROUP BY municipality, first_day
