-- Mean vegetation index per study municipality and month, without the season.
-- uses: ndvi_monthly_mean
SELECT municipality, obs_year, obs_month, n_values, ndvi FROM ndvi_monthly_mean
