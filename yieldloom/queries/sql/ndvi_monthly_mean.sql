-- Mean vegetation index per study municipality and month.
-- uses: typed_ndvi
SELECT municipality, obs_year, obs_month, season_start,
    printf('%02d/%02d', season_start % 100, (season_start + 1) % 100) AS season,
    count(ndvi) AS n_values, avg(ndvi) AS ndvi
FROM (
    SELECT *, year(obs_date)::INT AS obs_year, month(obs_date)::INT AS obs_month,
        (year(obs_date) - (month(obs_date) < 9)::INT)::INT AS season_start
    FROM typed_ndvi
)
WHERE obs_date IS NOT NULL AND municipality IN (SELECT municipality FROM study_municipalities)
GROUP BY municipality, obs_year, obs_month, season_start
