-- Harvest reports on the training or the held-out side.
-- uses: yield_prepare
SELECT *, count(*) OVER (PARTITION BY side) AS side_rows
FROM (
    SELECT report_id, municipality, season, yield_sc_ha,
        CASE WHEN season = '23/24' OR regexp_full_match(season, '[\t-\r\x85\pZ]*\+?0*2024[\t-\r\x85\pZ]*')
            THEN 'test' ELSE 'train' END AS side
    FROM yield_prepare
)
