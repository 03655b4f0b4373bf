-- The soil's water store, carried through each municipality's days one by one.
-- uses: locale_climate_scan
WITH RECURSIVE days AS MATERIALIZED (
    SELECT municipality_key, obs_date, sum(coalesce(rain, 0) - 0.8 * coalesce(eto, 0)) AS net,
        row_number() OVER (PARTITION BY municipality_key ORDER BY obs_date) AS day_no
    FROM locale_climate_scan
    GROUP BY municipality_key, obs_date
),
carried AS (
    SELECT *, net AS water FROM days WHERE day_no = 1
    UNION ALL
    SELECT days.*, least(greatest(carried.water, 0), 65) + days.net
    FROM carried JOIN days ON days.municipality_key = carried.municipality_key AND days.day_no = carried.day_no + 1
)
SELECT municipality_key, obs_date, net, least(greatest(water, 0), 65) AS reserve,
    greatest(water - 65, 0) AS overflow, greatest(-water, 0) AS deficit
FROM carried
