-- Missing values per column of each master table.
-- uses: daily_master, monthly_master_narrow, season_master_narrow
WITH counts AS (
    SELECT 'daily' AS grain, *
    FROM (UNPIVOT (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM daily_master)
        ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_values)
    UNION ALL
    SELECT 'monthly' AS grain, *
    FROM (UNPIVOT (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM monthly_master_narrow)
        ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_values)
    UNION ALL
    SELECT 'season' AS grain, *
    FROM (UNPIVOT (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM season_master_narrow)
        ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_values)
)
SELECT grain, column_name, n_rows, n_rows - n_values AS n_missing,
    100 * (n_rows - n_values) / nullif(n_rows, 0) AS missing_pct,
    row_number() OVER (PARTITION BY grain ORDER BY n_values, column_name)::INT AS missing_rank
FROM counts
