-- Municipality-seasons with several reports.
-- uses: yield_prepare
SELECT municipality, season, count(*) AS n_reports, count(DISTINCT (region, area, production)) AS n_versions,
    min(report_id) AS first_report_id, max(report_id) AS last_report_id,
    min(yield_sc_ha) AS min_yield, max(yield_sc_ha) AS max_yield
FROM yield_prepare
WHERE municipality IS NOT NULL AND season IS NOT NULL
GROUP BY municipality, season
HAVING count(*) > 1
