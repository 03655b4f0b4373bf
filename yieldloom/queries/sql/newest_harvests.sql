-- The newest valid report of each municipality and season.
-- uses: yield_prepare
SELECT municipality, season, report_id, region, area, production, yield_sc_ha, count(*) OVER same_key AS n_reports
FROM yield_prepare
WHERE municipality IS NOT NULL AND season IS NOT NULL
WINDOW same_key AS (PARTITION BY municipality, season)
QUALIFY report_id = max(report_id) OVER same_key
