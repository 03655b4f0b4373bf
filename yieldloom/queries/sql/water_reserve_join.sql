-- Master days with the reserve of the year before their season.
-- uses: daily_master, annual_water_balance
SELECT municipality, obs_date, season, prev_reserve, prev_year_rain
FROM daily_master
LEFT JOIN annual_water_balance balance
    ON municipality_key = lower(municipality) AND balance.obs_year = season_start
