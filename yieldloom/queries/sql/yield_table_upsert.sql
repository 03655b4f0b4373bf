-- The newest reports, overruled by the newest bulletin records.
-- uses: newest_harvests, harvest_csv_ingest
WITH changes AS (
    SELECT * FROM harvest_csv_ingest
    WHERE municipality IS NOT NULL AND season IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY municipality, season ORDER BY file_id DESC, record_no DESC) = 1
)
SELECT municipality, season, changes.region, changes.area, changes.production, changes.yield_sc_ha,
    CASE WHEN report_id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM changes LEFT JOIN newest_harvests USING (municipality, season)
UNION ALL
SELECT municipality, season, region, area, production, yield_sc_ha, 'kept'
FROM newest_harvests ANTI JOIN changes USING (municipality, season)
