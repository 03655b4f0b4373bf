-- The monthly master, marking the rows that the readings before 2024 did not give.
-- uses: monthly_master, named_readings, typed_ndvi
WITH early_days AS (
    SELECT municipality, year(obs_date) AS obs_year, month(obs_date) AS obs_month,
        first(soil ORDER BY reading_id) FILTER (soil IS NOT NULL) AS soil
    FROM named_readings
    WHERE received_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'
    GROUP BY municipality, obs_date
),
early_months AS (
    SELECT DISTINCT municipality, year(obs_date) AS obs_year, month(obs_date) AS obs_month
    FROM typed_ndvi
    WHERE received_at < TIMESTAMPTZ '2024-01-01 00:00:00+00' AND ndvi IS NOT NULL
),
first_build AS (
    SELECT DISTINCT *, true AS was_built
    FROM early_days JOIN early_months USING (municipality, obs_year, obs_month)
)
SELECT monthly_master.*, was_built IS NULL AS is_new
FROM monthly_master LEFT JOIN first_build USING (municipality, obs_year, obs_month, soil)
