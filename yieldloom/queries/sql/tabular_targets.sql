-- The rows of the panel at or above the yield floor.
-- uses: panel
SELECT *, season_start = 2023 AS is_test FROM panel WHERE yield_exact >= 10
