-- The training rows in contiguous folds.
-- uses: tabular_targets
SELECT grain, municipality, period_start, row_number() OVER in_order AS row_no,
    (ntile(3) OVER in_order - 1)::INT AS fold_of_3, (ntile(5) OVER in_order - 1)::INT AS fold_of_5
FROM tabular_targets
WHERE NOT is_test
WINDOW in_order AS (PARTITION BY grain ORDER BY municipality, period_start)
