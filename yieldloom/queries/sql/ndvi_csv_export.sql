-- The processed vegetation index as its CSV export holds it.
-- uses: typed_ndvi
SELECT obs_date, CASE WHEN ndvi = 0 THEN '0.0000' ELSE printf('%.4f', ndvi) END AS ndvi_text, ndvi, municipality
FROM typed_ndvi
WHERE municipality IN (SELECT municipality FROM study_municipalities)
