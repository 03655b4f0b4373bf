-- Ordered codes of the daily master's text columns.
-- uses: daily_master
SELECT column_name,
    CASE WHEN category IS NULL THEN -1
        ELSE row_number() OVER (PARTITION BY column_name ORDER BY category NULLS LAST) - 1 END::INT AS code,
    category, count(*) AS n_rows
FROM (
    SELECT unnest(['municipality', 'season', 'soil', 'region']) AS column_name,
        unnest([municipality, season, soil, region]) AS category
    FROM daily_master
)
GROUP BY column_name, category
